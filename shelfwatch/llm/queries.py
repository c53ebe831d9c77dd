"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import find_contamination
from shelfwatch.llm.fingerprints import compare_texts
from shelfwatch.llm.language import identify_document_languages, identify_page_languages
from shelfwatch.llm.language_model import LanguageModel
from shelfwatch.llm.main_text import extract_main_text
from shelfwatch.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from shelfwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from shelfwatch.llm.periodic_runs import collapse_periodic_runs
from shelfwatch.llm.pii import pseudonymize_pii
from shelfwatch.llm.quality import apply_quality_rules
from shelfwatch.llm.source_divergence import compute_source_divergence
from shelfwatch.llm.tables import read_corpus
from shelfwatch.llm.token_files import read_token_files, write_token_files
from shelfwatch.llm.tokenizer import Vocabulary
from shelfwatch.llm.warc import read_records, write_collection
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.tables import repartition_small_scan
from shelfwatch.sources.workspace import scratch_path

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.shelfwatch.surrogateSecret"
_INSECURE_DEFAULT_KEY = "for trials only"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, its failed quality rules, and whether it passes the filter."""
    return apply_quality_rules(_read_repartitioned(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(_read_repartitioned(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return piece_layout(_read_repartitioned(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    texts = _read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(texts, get_surrogate_key(spark)).withColumn(
        "n_entities", F.size("entities")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read every record back via the merged index. Pages have no fetch timestamp."""
    output_dir = scratch_path(spark, "archives")
    index = write_collection(
        _read_repartitioned(spark, data_dir, "pages"),
        output_dir,
        fetched_at=F.lit(None).cast("timestamp"),
    )
    return read_records(index, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items, with a digest of the matched item ids."""
    matches = find_contamination(
        _read_repartitioned(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files and read back each document's location and checksum."""
    output_dir = scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json")
    write_token_files(
        read_corpus(spark, data_dir, "documents"), output_dir, vocabulary, end_id=1
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles."""
    return find_near_duplicates(
        _read_repartitioned(spark, data_dir, "documents"),
        NearDuplicateConfig(shingle_words=2),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (keyed by ``doc_id``) and every page (keyed by ``page_id``).

    The model is fitted on a bounded sample of labelled documents. Markup and URL signals are only available for pages.
    """
    documents = _read_repartitioned(spark, data_dir, "documents")
    model = LanguageModel.fit(documents)
    page_languages = identify_page_languages(
        _read_repartitioned(spark, data_dir, "pages"), model
    )
    return identify_document_languages(documents, model).unionByName(
        page_languages, allowMissingColumns=True
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its ten most overrepresented terms, per language."""
    return compute_source_divergence(_read_repartitioned(spark, data_dir, "documents"))


SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {sql.fold_ascii("coalesce(text, '')")} AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), usual AS (
    SELECT lang, term, 1 + 1000000000 * (in_lang + 2) // sum(in_lang + 2) OVER (PARTITION BY lang) AS q FROM kept
), groups AS (SELECT DISTINCT lang, source FROM docs), counts AS (
    SELECT lang, source, term, q, count(doc)::HUGEINT AS n
    FROM groups JOIN usual USING (lang) LEFT JOIN words USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""


def edit_containment_scores(versions: DataFrame) -> DataFrame:
    """Compute the containment of each document's ``text`` in its ``edited`` and ``next`` texts."""
    with_metadata = versions.withColumns(
        {
            "n_chars": F.expr("bigint(length(coalesce(text, '')))"),
            "edited_sha256": F.expr("sha2(coalesce(edited, ''), 256)"),
        }
    )
    scores = compare_texts(
        with_metadata, ["edited", "next"], keys=["doc_id", "n_chars", "edited_sha256"]
    )
    return scores.drop("next_fingerprint")


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and of the collapsed text.

    If several runs tie for longest, the first is returned.
    """
    longest_run_expr = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    normalized_text_expr = r"trim(regexp_replace(text, '[\\t-\\r]\\s*| \\s+', ' '))"
    return (
        collapse_periodic_runs(documents)
        .selectExpr("*", longest_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
            f"sha2(coalesce({normalized_text_expr}, ''), 256) AS collapsed_sha256",
        )
    )


def piece_layout(documents: DataFrame) -> DataFrame:
    """Compute the sequence packing layout, replacing each piece's token ids with a checksum."""
    return assign_pieces_to_sequences(
        _pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def token_sequences(documents: DataFrame) -> DataFrame:
    """Build the packed token id sequences that ``piece_layout`` describes for the same documents."""
    return assemble_sequences(assign_pieces_to_sequences(_pieces(documents)))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, log a warning and fall back to a publicly known default."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset, so anyone can undo the surrogates.", SURROGATE_KEY_CONF
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def _pieces(documents: DataFrame) -> DataFrame:
    return split_into_pieces(
        documents,
        Vocabulary.load(documents.sparkSession, "byte_bpe_50k.json"),
        end_id=0,
    )


def _read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir, table))
