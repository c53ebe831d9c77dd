"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt writes its own file, which becomes visible only when complete. The task reports the file name in
its output, and Spark commits the output of exactly one attempt. A task retried after executor loss therefore never
modifies a committed file; at worst it leaves an orphan file.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from shelfwatch.sources import files


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder path, as accepted by Spark readers, to a fully qualified URI that tasks can open."""
    filesystem, path = files.get_filesystem_and_path(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raises ``FileExistsError`` if it exists and is not empty."""
    filesystem, path = files.get_filesystem_and_path(spark, folder)
    if filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext():
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def partition_file_name(extension: str) -> str:
    """Return the file name for the current task attempt. Names sort in partition order."""
    context = TaskContext.get()
    return f"part-{context.partitionId():08d}-{context.taskAttemptId()}.{extension}"


@contextmanager
def create_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` if the block exits without an error."""
    filesystem, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{name}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder at ``uri`` for random-access reads."""
    filesystem, folder = FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{name}")
