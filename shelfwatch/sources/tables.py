"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources import files
from shelfwatch.sources.schemas import INPUT_TABLES

# Above this many partitions, listing the whole table is cheaper than checking each partition path.
MAX_NAMED_PARTITIONS = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of a plain table in ``folder``, which may be a Parquet file or a directory of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_partitions(folder: str, name: str, batch: DataFrame, column: str) -> DataFrame:
    """Read a superset of the input table rows that match ``batch`` on the integer ``column``.

    If the table is partitioned by that column, as in ``responses.parquet/run_id=7/``, only the matching partitions
    are listed, so the listing cost does not grow with the table's history. Otherwise, the full table is returned.
    """
    spark = batch.sparkSession
    path = table_path(folder, name)
    if not (files.find_first_entry(spark, path) or "").startswith(f"{column}="):
        return read_table(spark, folder, name)
    values = batch.select(column).dropna().distinct().take(MAX_NAMED_PARTITIONS + 1)
    partitions = (
        [f"{path}/{column}={value}" for (value,) in values]
        if len(values) <= MAX_NAMED_PARTITIONS
        else [path]
    )
    empty_df = empty_table(spark, INPUT_TABLES[name])
    if not (
        existing := [
            partition for partition in partitions if files.exists(spark, partition)
        ]
    ):
        return empty_df
    return (
        spark.read.schema(empty_df.schema)
        .option("basePath", path)
        .parquet(*existing)
        .select(empty_df.columns)
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan before parsing if it would leave most cores idle. Large scans are returned unchanged.

    Spark splits files by their compressed size, and a few megabytes of pages take many seconds to parse.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_tasks = scan.rdd.getNumPartitions()
    if num_tasks < num_cores:
        # A small file usually has one row group, in which case all but one of its splits are empty.
        num_tasks = min(num_tasks, len(scan.inputFiles()) or num_tasks)
    return scan.repartition(num_cores) if 2 * num_tasks < num_cores else scan


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession,
    landing_folder: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from the Parquet files in a landing folder, oldest file first.

    A single-file table is delivered once, as one batch.
    """
    if files.is_file(spark, landing_folder):
        # Spark's file source requires a directory or a glob, so convert the file name to a glob pattern.
        landing_folder = f"{landing_folder[:-1]}[{landing_folder[-1]}]"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)
