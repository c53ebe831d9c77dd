"""Store a corpus as bit-packed token ids, in files that support random access during training.

Each ``doc_id`` range partition becomes one file. A Parquet manifest, written last, records each file's global token
offset. The file layout is as follows, all little-endian:

================  ==========================================================================
blocks            ``block_tokens`` ids each (the last may have fewer), packed to ``bits`` bits
block offsets     int64, one per block plus the end offset
block checksums   int64, the CRC-32 of each block
document ids      int64, ascending, nulls first
token offsets     int64, one per document plus the end offset
footer            ``bits``, ``block_tokens``, block count, document count and null id count,
                  all int64, followed by the eight magic bytes ``TOKPACK1``
================  ==========================================================================
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bit_packing, task_files
from shelfwatch.llm.tasks import (
    CHUNK_BYTES,
    map_partitions,
    estimate_num_partitions,
    run_bounds,
)
from shelfwatch.llm.tokenizer import TOKEN_ID, Vocabulary
from shelfwatch.llm.words import array_from_bytes, lengths_to_offsets
from shelfwatch.operators.slices import Slices, running_sum
from shelfwatch.sources.workspace import materialize, short_lived_tables, write_and_read

DEFAULT_BLOCK_TOKENS = 1 << 16
_INPUT_BYTES_PER_FILE = 1 << 30
_FOOTER = struct.Struct("<5q8s")
_MAGIC = b"TOKPACK1"
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int = DEFAULT_BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty. Returns the manifest: one row per file, with its global token offset in ``start``.

    A null or empty text produces only ``end_id``, and a long text can span multiple blocks. Null ids sort first, ties
    are broken by a hash of the text, and duplicate rows are kept. Empty input produces an empty manifest and no
    token files. Other input columns are ignored, regardless of name.
    """
    spark = documents.sparkSession
    uri = task_files.create_output_folder(spark, folder)
    bits = bit_packing.min_bit_width(max(vocabulary.size, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first := next(batches, None)) is None:
            return
        file_name = task_files.partition_file_name("tokens")
        encoded = (
            (batch["doc_id"], *vocabulary.encode(batch["text"], end_id))
            for batch in chain([first], batches)
        )
        with task_files.create_file(uri, file_name) as stream:
            doc_ids, n_tokens = _write(stream, encoded, bits, block_tokens)
        yield [[file_name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens]]

    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample boundaries.
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = "doc_id", F.xxhash64("text")
    partitioned = texts.repartitionByRange(
        estimate_num_partitions(texts, _INPUT_BYTES_PER_FILE), *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys)
    with short_lived_tables(spark):
        file_stats = materialize(
            map_partitions(sorted_texts, write_partition, _MANIFEST_SCHEMA),
            "token-files",
        )
        with_offsets = Slices.of(file_stats, [], ["file"]).scan(
            file_stats, end=running_sum("n_tokens")
        )
        manifest = with_offsets.withColumn(
            "start", F.col("end") - F.col("n_tokens")
        ).drop("end")
        return write_and_read(manifest, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``.

    If ``doc_id_range`` (inclusive) is given, only the files and blocks containing those documents are read.
    """
    uri = task_files.resolve_folder_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if doc_id_range is not None:
        starts_after_range = F.coalesce(
            F.col("first_doc_id") > doc_id_range[1], F.lit(False)
        )
        manifest = manifest.filter(
            (F.col("last_doc_id") >= doc_id_range[0]) & ~starts_after_range
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_file(uri, entry["file"]) as source:
                file = TokenFile(source)
                for start, stop in file.batches(doc_id_range):
                    offsets = file.token_offsets[start : stop + 1]
                    ids = array_from_bytes(
                        file.tokens(offsets[0], offsets[-1]),
                        (offsets - offsets[0]) * TOKEN_ID.itemsize,
                    )
                    yield [
                        file.doc_ids[start:stop],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = manifest.select("file", "start").repartition(num_partitions)
    return map_partitions(
        entries,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` spans ``token_offsets[i]`` up to the next offset."""

    def __init__(self, source: pa.NativeFile):
        footer_start = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        self.bits, self._block_tokens, n_blocks, n_documents, self._without_id, _ = (
            _FOOTER.unpack(footer)
        )
        sizes = [n_blocks + 1, n_blocks, n_documents, n_documents + 1]
        index = np.frombuffer(
            source.read_at(8 * sum(sizes), footer_start - 8 * sum(sizes)), "<i8"
        )
        self._block_offsets, self._sums, doc_ids, self.token_offsets = np.split(
            index, np.cumsum(sizes)[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < self._without_id)
        self._source = source

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.token_offsets[-1]:
            raise IndexError(f"The file has no ids from {start} up to {stop}.")
        first_block, offset_in_block = divmod(start, self._block_tokens)
        blocks = [
            self._block(index)
            for index in range(first_block, (stop - 1) // self._block_tokens + 1)
        ]
        return np.concatenate(blocks)[offset_in_block : offset_in_block + stop - start]

    def batches(
        self, doc_id_range: tuple[int, int] | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield document index ranges of about ``CHUNK_BYTES``, covering the file or the inclusive ``doc_id_range``."""
        start, stop = 0, len(self.doc_ids)
        if doc_id_range is not None:
            non_null_ids = self.doc_ids[self._without_id :].to_numpy()
            start = self._without_id + np.searchsorted(
                non_null_ids, doc_id_range[0], "left"
            )
            stop = self._without_id + np.searchsorted(
                non_null_ids, doc_id_range[1], "right"
            )
        if start < stop:
            yield from pairwise(
                start
                + run_bounds(
                    self.token_offsets[start:stop] * TOKEN_ID.itemsize // CHUNK_BYTES
                )
            )

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2]
        data = self._source.read_at(stop - start, start)
        if zlib.crc32(data) != self._sums[block_index]:
            raise ValueError(f"Block {block_index} of the token file is damaged.")
        return bit_packing.unpack(data, self.bits, self._block_tokens)


def _write(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bits: int,
    block_tokens: int,
) -> tuple[pa.Array, int]:
    """Stream batches of document ids, token ids and offsets to a file. Return all document ids and the token count."""
    doc_id_arrays = []
    doc_lengths = []
    block_sizes = []
    checksums = []

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), block_tokens):
            data = bit_packing.pack(token_ids[start : start + block_tokens], bits)
            stream.write(data)
            block_sizes.append(len(data))
            checksums.append(zlib.crc32(data))

    buffer = np.empty(0, TOKEN_ID)
    for batch_doc_ids, token_ids, offsets in batches:
        # Copy the column, since a reference to it would keep the whole batch, including its texts, in memory.
        doc_id_arrays.append(pa.concat_arrays([batch_doc_ids]))
        doc_lengths.append(np.diff(offsets))
        buffer = np.concatenate((buffer, token_ids))
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % block_tokens]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    doc_ids = pa.concat_arrays(doc_id_arrays)
    token_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    for section in (
        lengths_to_offsets(block_sizes),
        checksums,
        doc_ids.fill_null(0),
        token_offsets,
    ):
        stream.write(np.asarray(section, "<i8").tobytes())
    stream.write(
        _FOOTER.pack(
            bits, block_tokens, len(checksums), len(doc_ids), doc_ids.null_count, _MAGIC
        )
    )
    return doc_ids, int(token_offsets[-1])
