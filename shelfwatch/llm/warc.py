"""Write pages to WARC files, build a merged capture index, and read records through that index.

A collection is a folder of ``part-*.warc.gz`` files and an ``index`` table. Each task archives its partition and
emits one index line per record. These runs are merged by URL key and timestamp, so the index lists each URL's
captures in chronological order. The index is written last and commits the collection.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let
from shelfwatch.llm import task_files
from shelfwatch.llm.run_merge import DEFAULT_SHARD_LINES, merge_lines
from shelfwatch.llm.tasks import CHUNK_BYTES, map_partitions
from shelfwatch.llm.warc_records import (
    Capture,
    Record,
    decode_record,
    encode_info,
    encode_record,
)
from shelfwatch.operators.slices import Slices, skew_join, position, previous
from shelfwatch.sources.workspace import materialize, short_lived_tables, write_and_read

DEFAULT_MIN_REVISIT_BYTES = 1000
_MAX_BROADCAST_BYTES = 32 << 20
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_HISTORY_COLUMNS = {
    "url_key": "string",
    "timestamp": "string",
    "position": "bigint",
    "capture_no": "bigint",
}


def write_collection(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = DEFAULT_MIN_REVISIT_BYTES,
    shard_lines: int = DEFAULT_SHARD_LINES,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and ``html`` in a new or empty ``folder``, and return the index.

    ``fetched_at`` is each row's capture time and defaults to now. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the highest page id is stored as a response, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null timestamp becomes the
    Unix epoch. Payloads are never truncated. Every row produces a record: duplicate rows produce identical records,
    and a row with a null id is always a response. Ties on URL key and timestamp are broken by page id. Empty input
    produces an empty index and no WARC files. Other input columns are ignored, regardless of name.
    """
    spark = pages.sparkSession
    uri = task_files.create_output_folder(spark, folder)
    captures = _prepare_captures(
        pages, F.lit(datetime.now(UTC)) if fetched_at is None else fetched_at
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first := next(batches, None)) is None:
            return
        file_name = task_files.partition_file_name("warc.gz")
        with task_files.create_file(uri, file_name) as stream:
            offset = stream.write(encode_info(file_name, first["date"][0].as_py()))
            for batch in chain([first], batches):
                index_lines = []
                for *capture, payload, key, original in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    gzip_member, digest = encode_record(
                        Capture(*capture), payload, original and Capture(**original)
                    )
                    record_type = "revisit" if original else "response"
                    index_lines.append(
                        f"{key} {record_type} {digest} {file_name} {offset} {len(gzip_member)}"
                    )
                    offset += stream.write(gzip_member)
                yield [index_lines]

    with short_lived_tables(spark):
        records = _with_originals(captures, min_revisit_bytes)
        index_lines = materialize(
            map_partitions(records, write_partition, "line string"), "runs"
        )
        entries = _parse_index_entries(merge_lines(index_lines, shard_lines))
        slices = Slices.of(entries, ["url_key"], ["position"], index_lines.count())
        histories = slices.scan(
            entries, capture_no=position(), before=previous("payload_digest")
        )
        index = histories.withColumn(
            "changed", F.col("payload_digest") != F.col("before")
        ).drop("before")
        return write_and_read(index.orderBy("position"), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record, stored in ``position`` order (``url_key``, ``timestamp``, page id).

    ``capture_no`` numbers each key's captures from 1, and ``changed`` flags payloads that differ from the previous
    capture. ``file``, ``offset`` and ``length`` locate the record. Filtering on ``url_key`` skips most of the index.
    """
    return spark.read.parquet(f"{folder}/index")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the WARC records for the given index entries, along with their capture history columns.

    Responses are verified against their digests. A revisit has a null ``payload``; page ``refers_to`` holds it.
    """
    uri = task_files.resolve_folder_uri(entries.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            start = 0
            for records in _batch_records(_fetch_records(uri, batch)):
                yield [
                    *map(list, zip(*records)),
                    *batch.select(list(_HISTORY_COLUMNS))
                    .slice(start, len(records))
                    .columns,
                ]
                start += len(records)

    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = entries.select(
        "file", "offset", "length", *_HISTORY_COLUMNS
    ).repartition(num_partitions, "file", F.expr("offset >> 20"))
    schema = ", ".join(
        [
            _RECORD_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in _HISTORY_COLUMNS.items()),
        ]
    )
    return map_partitions(
        partitioned.sortWithinPartitions("file", "offset"), read_partition, schema
    )


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: ``https://www.Shop.example/A?b=1&a=2#c`` becomes ``example,shop)/a?a=2&b=1``."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::80|:443|(:\d+))?(?=[/?#]|$))?"
    pattern += r"([^?#]*)\??([^#]*)"

    def to_surt(lowercase_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(lowercase_url, pattern, group) for group in range(1, 5)
        )
        sorted_query = F.array_join(
            F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
        )
        host_and_path = F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            port,
            F.lit(")/"),
            F.btrim(path, F.lit("/")),
        )
        return F.concat_ws("?", host_and_path, F.when(query != "", sorted_query))

    return let(F.lower(url), to_surt)


def _prepare_captures(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Build each page's WARC header values, its payload, and the sort key that prefixes its index line."""
    page_id = F.col("page_id").cast("bigint")
    cleaned_url = F.replace(
        F.regexp_replace(F.trim("url"), r"[\x00-\x1f\x7f]", ""),
        F.lit(" "),
        F.lit("%20"),
    )
    uri = F.when(cleaned_url != "", cleaned_url).otherwise("about:blank")
    epoch_seconds = F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    fetched_at_utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    sortable_id = F.coalesce(
        F.lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0"), F.lit("-")
    )
    return pages.select(
        page_id.alias("page_id"),
        uri.alias("uri"),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        F.concat_ws(
            " ",
            url_key(uri),
            F.date_format(fetched_at_utc, "yyyyMMddHHmmss"),
            sortable_id,
        ).alias("key"),
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` capture to rows with a duplicate payload. Groups by digest, never by the payload itself."""
    capture = F.struct("page_id", "uri", "date")
    # The payload hash disambiguates rows that share an id, so only the matching row becomes a revisit.
    hashed = captures.withColumn("mark", F.xxhash64("payload"))
    eligible = hashed.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(
        eligible.select(
            "page_id", "uri", "date", "mark", F.sha1("payload").alias("digest")
        ),
        "digests",
    )
    originals = digests.groupBy("digest", "mark").agg(
        F.max(capture).alias("original"), F.count("*").alias("copies")
    )
    revisits = materialize(
        skew_join(
            digests, originals.filter("copies > 1"), ["digest", "mark"], "page_id"
        )
        .filter("page_id != original.page_id")
        .select("page_id", "mark", "original")
        .distinct(),
        "revisits",
    )
    estimated_bytes = (
        revisits.agg(F.sum(F.octet_length("original.uri") + 100)).first()[0] or 0
    )
    revisits = (
        F.broadcast(revisits) if estimated_bytes <= _MAX_BROADCAST_BYTES else revisits
    )
    return hashed.join(revisits, ["page_id", "mark"], "left").select(
        *captures.columns, "original"
    )


def _parse_index_entries(merged_lines: DataFrame) -> DataFrame:
    fields = F.split("line", " ")
    return merged_lines.select(
        "position",
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        fields[3].alias("record_type"),
        fields[4].alias("payload_digest"),
        fields[5].alias("file"),
        fields[6].cast("bigint").alias("offset"),
        fields[7].cast("bigint").alias("length"),
    )


def _fetch_records(uri: str, entries: pa.RecordBatch) -> Iterator[Record]:
    locations = zip(
        *(entries[name].to_pylist() for name in ("file", "offset", "length"))
    )
    for file_name, file_locations in groupby(locations, lambda location: location[0]):
        with task_files.open_file(uri, file_name) as archive:
            buffer_start, buffer = 0, b""
            for _, offset, length in file_locations:
                # Read ahead to fetch adjacent records in a single storage request.
                if offset + length > buffer_start + len(buffer):
                    buffer_start, buffer = offset, archive.read_at(
                        max(length, 1 << 18), offset
                    )
                yield decode_record(
                    buffer[offset - buffer_start : offset - buffer_start + length]
                )


def _batch_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record.payload_bytes
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
