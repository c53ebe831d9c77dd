"""Corpus table schemas and helpers for filtering documents by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.tables import table_path
from shelfwatch.sources.workspace import count_rows

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}

MAX_BROADCAST_IDS = 500_000


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(folder, name))


def keep_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in the materialized table ``ids``, using a null-safe semi join."""
    return _filter_by_id(documents, documents["doc_id"], ids, "semi")


def drop_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in the materialized table ``ids``, using a null-safe anti join."""
    return _filter_by_id(documents, documents["doc_id"], ids, "anti")


def with_fallback_ids(documents: DataFrame) -> DataFrame:
    """Fill null ``doc_id`` values with a hash of the text, so those rows can be evaluated individually."""
    return documents.withColumn("doc_id", _id_or_text_hash(documents))


def drop_rejected(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``drop_ids``, for IDs derived from ``with_fallback_ids(documents)``."""
    return _filter_by_id(documents, _id_or_text_hash(documents), ids, "anti")


def prepare_filter_keys(
    materialized_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select semi or anti join keys from a materialized table. Broadcast them if it is small, otherwise deduplicate."""
    keys = materialized_df.select(*columns)
    return (
        F.broadcast(keys)
        if count_rows(materialized_df) <= MAX_BROADCAST_IDS
        else keys.distinct()
    )


def _id_or_text_hash(documents: DataFrame) -> Column:
    return F.coalesce(documents["doc_id"].cast("bigint"), F.xxhash64(documents["text"]))


def _filter_by_id(
    documents: DataFrame, join_key: Column, ids: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join the documents to ``ids``. A small ID table is broadcast; otherwise both sides are shuffled."""
    filter_keys = prepare_filter_keys(ids, F.col("doc_id").alias("listed_id"))
    return documents.join(
        filter_keys, join_key.eqNullSafe(filter_keys["listed_id"]), how
    )
