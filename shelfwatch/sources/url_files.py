"""Reader for text files with one URL per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import trim
from shelfwatch.functions.urls import is_blank_or_comment
from shelfwatch.operators.slices import broadcast_or_skew_join
from shelfwatch.sources import files
from shelfwatch.sources.workspace import materialize

DEFAULT_WHOLE_FILE_BYTES = 16 << 20

_LINE_END = r"[\n\x0b\f\r\x1c-\x1e\x85\u2028\u2029]"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE = "_metadata.file_path"
_FILE_SIZE = "_metadata.file_size"
_SPLIT_START = "_metadata.file_block_start"


def read_url_files(
    spark: SparkSession, path: str, whole_file_bytes: int = DEFAULT_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return the ``file``, ``pos`` and ``url`` of every line under ``path``, skipping blank lines and comments.

    Files are UTF-8. Those up to ``whole_file_bytes`` are read whole. Larger files are split across tasks at line
    feeds and carriage returns, with the same result, so file size is not limited by task memory.

    Spark ignores files whose names start with an underscore or a dot, so this raises ``ValueError`` rather than
    silently dropping their URLs. Dotfiles inside a folder are skipped instead, since other tools often create them.
    """
    is_hidden = path.rstrip("/").rpartition("/")[2].startswith(("_", "."))
    pattern = path if is_hidden and files.is_file(spark, path) else f"{path}/_*"
    if hidden_files := set(files.list_matching_files(spark, pattern)) - {"_SUCCESS"}:
        raise ValueError(
            f"Spark cannot read files with these names; rename them: {', '.join(sorted(hidden_files))}"
        )

    # Spark pushes file size predicates down to the file listing, so excluded files are never opened.
    is_large = F.col(_FILE_SIZE) > whole_file_bytes
    small_file_urls = (
        spark.read.text(path, wholetext=True)
        .filter(~is_large)
        .select(
            F.col(_FILE).alias("file"),
            F.posexplode(_extract_urls(F.col("value"))).alias("pos", "url"),
        )
        .withColumn("pos", F.expr("pos + 1L"))
    )
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(is_large)
        .select(_FILE, "path")
        .collect()
    )
    if not large_files:
        return small_file_urls
    bom_files = [
        uri
        for uri, location in large_files
        if files.file_starts_with(spark, location, _BYTE_ORDER_MARK.encode())
    ]
    return small_file_urls.union(
        _read_in_splits(spark.read.text(path).filter(is_large), bom_files)
    )


def _extract_urls(text: Column) -> Column:
    return F.filter(
        F.transform(F.split(text, _LINE_END), trim),
        lambda line: ~is_blank_or_comment(line),
    )


def _read_in_splits(lines: DataFrame, bom_files: list[str]) -> DataFrame:
    """Number the URLs locally within each split, then offset them by the URL count of the file's earlier splits.

    Spark's line reader strips a leading byte-order mark (BOM), so it is restored for the files in ``bom_files``.
    """
    # A task reads its splits sequentially, so these ids follow file order and are deterministic across task retries.
    row_id = F.monotonically_increasing_id()
    lines = lines.select(
        F.col(_FILE).alias("file"), F.col(_SPLIT_START).alias("split"), "value"
    )
    if bom_files:
        is_bom_split = F.col("file").isin(bom_files) & (F.col("split") == 0)
        is_first_line = (
            F.row_number().over(Window.partitionBy("file").orderBy("line")) == 1
        )
        value_with_bom = F.concat(
            F.when(is_first_line, _BYTE_ORDER_MARK).otherwise(""), "value"
        )
        bom_split_lines = lines.filter(is_bom_split).withColumn("line", row_id)
        lines = lines.filter(~is_bom_split).union(
            bom_split_lines.select("file", "split", value_with_bom)
        )
    urls = lines.select(
        "file", "split", F.explode(_extract_urls(F.col("value"))).alias("url")
    )
    urls = materialize(urls.withColumn("number", row_id), "split-urls")

    splits = urls.groupBy("file", "split").agg(
        F.count("*").alias("count"), F.max("number").alias("last")
    )
    running_count = F.sum("count").over(Window.partitionBy("file").orderBy("split"))
    offsets = materialize(
        splits.select("file", "split", (running_count - F.col("last")).alias("shift")),
        "splits",
    )
    return broadcast_or_skew_join(
        urls, offsets, ["file", "split"], "number"
    ).selectExpr("file", "number + shift AS pos", "url")
