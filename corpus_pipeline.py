"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory, which supplies the labelled documents
for the language model and the benchmark. All but the last return exactly the ``documents`` columns, so extra input
columns are ignored regardless of name. Nulls pass through unless a stage says otherwise. Rows with the same id are
kept or dropped together, rows with a null id are evaluated individually, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.language import filter_by_language
from shelfwatch.llm.language_model import LanguageModel
from shelfwatch.llm.near_duplicates import drop_near_duplicates
from shelfwatch.llm.pii import pseudonymize_pii
from shelfwatch.llm.queries import piece_layout, get_surrogate_key, token_sequences
from shelfwatch.llm.tables import read_corpus
from shelfwatch.sources.tables import repartition_small_scan, table_path
from shelfwatch.sources.workspace import (
    materialize,
    scratch_path,
    short_lived_tables,
    write_and_read,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is unknown or uncertain, including texts that are null, empty or have no letters.

    Long texts are scored in full. A tie between two languages is uncertain unless the document's source breaks it.
    """
    model = LanguageModel.fit(read_corpus(spark, sf_dir, "documents"))
    return filter_by_language(_prepare_documents(docs), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates, at 80% similarity over five-word shingles.

    Long texts are shingled in full and the threshold is inclusive. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Long texts are scanned in full, and null or empty texts count as clean. A single matching item is sufficient.
    """
    return drop_contaminated(
        _prepare_documents(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the modified texts. No document is dropped.

    Long texts are scanned in full. When matches overlap, the earliest is replaced, with ties going to the longest.
    """
    pseudonymized_df = pseudonymize_pii(
        _prepare_documents(docs), get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. A null text yields only the end token.

    Only texts longer than one sequence are split. Chunks of equal length are distributed by a hash of their ids.
    """
    return piece_layout(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", use_surrogates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return each chunk's sequence and position.

    Each stage's output is written as Parquet and read back by the next. The cleaned ``documents`` and their ``pieces``
    are kept in ``output_dir``, by default a new directory in the shared scratch space. Intermediate tables are deleted.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    logging.getLogger(__name__).info(
        "The cleaned documents and their pieces go to %s", output_dir
    )
    output_tables = {"pii": "documents", "packing": "pieces"}
    docs = read_corpus(spark, sf_dir, "documents")
    with short_lived_tables(spark):
        for name, stage in STAGES:
            stage_df = stage(spark, docs, sf_dir)
            if name in output_tables:
                docs = write_and_read(
                    stage_df, table_path(output_dir, output_tables[name])
                )
            else:
                docs = materialize(stage_df, name)
    return docs


def read_training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the token ids and document boundaries of each sequence, given the output directory of ``run``."""
    return token_sequences(
        _prepare_documents(read_corpus(spark, output_dir, "documents"))
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))
