"""Language identification by Bayesian fusion of text likelihood and source metadata.

    P(language | row)  ∝  P(text | language) · P(declared | language) · P(suffix | language) · P(language | host)

The host prior is estimated from the input table. Row-level language probabilities are summed per host, per site and
globally, and each level is smoothed towards its parent level. Each row is excluded from its own prior (leave-one-out).
The text likelihood dominates for long texts; short ones rely more on their markup, URL and host prior.

Texts are scored map-side. Only a few numbers per row are materialised and shuffled.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let
from shelfwatch.llm.language_model import LanguageModel
from shelfwatch.llm.main_text import main_text
from shelfwatch.llm.tables import drop_rejected, with_fallback_ids
from shelfwatch.llm.tasks import map_chunks
from shelfwatch.operators.slices import skew_join
from shelfwatch.sources.workspace import materialize

UNKNOWN_LANGUAGE = "und"

# Country-specific top-level domains (TLDs) that have one dominant language.
TLDS_BY_LANGUAGE = {
    "ar": "eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc",
    "he": "il",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*?)\.?(?:[:/?#]|\s*$)"
_REGISTERED_DOMAIN = r"((?:[^.]+\.)?(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*(?:content-language|og:locale["'\s]))[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and row filtering criteria for language identification."""

    declared_accuracy: float = 0.85
    suffix_accuracy: float = 0.7
    prior_strength: float = 10.0
    """Pseudo-count: the number of rows at which a host's or site's distribution weighs as much as its parent's."""
    min_confidence: float = 0.8
    languages: Collection[str] | None = None
    """The languages to keep. Defaults to all of the model's languages."""


def identify_document_languages(
    documents: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence`` and ``kept`` per row, based on its ``text`` and ``source``.

    The source is used as the host, and null sources are grouped as one host. Text without letters, including null or
    empty text, gets language ``und`` with confidence 0. Text in an unknown language is also ``und``, and neither is
    kept. Long texts are not truncated, and ties between languages are broken alphabetically. Each input row produces
    one output row, including duplicates and rows with null ids, so empty input gives empty output. Other input
    columns are ignored regardless of name; a ``lang`` label is never used as evidence.
    """
    source = F.coalesce("source", F.lit(""))
    null_string = F.lit(None).cast("string")
    input_df = _prepare_inputs(
        documents,
        "doc_id",
        "text",
        declared=null_string,
        suffix=null_string,
        host=source,
        site=source,
    )
    return _fuse_scores(
        _with_text_scores(input_df, model, lambda texts: texts), model, config
    ).withColumnRenamed("id", "doc_id")


def identify_page_languages(
    pages: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Identify each page's language from the main text and declared language of ``html`` and the host of ``url``.

    The output matches ``identify_document_languages``, keyed by ``page_id``. Null or malformed URLs, and declared
    languages that the model does not support, contribute no evidence.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST, 1)
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        )
    )
    tld = F.substring_index(host, ".", -1)
    site = F.regexp_extract(F.substring_index(host, ".", -3), _REGISTERED_DOMAIN, 1)
    input_df = _prepare_inputs(
        pages,
        "page_id",
        "html",
        declared=F.lower(declared),
        suffix=tld,
        host=host,
        site=site,
    )
    scored_df = _with_text_scores(
        input_df,
        model,
        lambda html: pa.array(map(main_text, html.to_pylist()), pa.large_string()),
    )
    return _fuse_scores(scored_df, model, config).withColumnRenamed("id", "page_id")


def filter_by_language(
    documents: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the rows that pass the language filter, with all their columns.

    Rows that share an id are kept or dropped together. Rows with a null id are evaluated individually.
    """
    rejected_ids = (
        identify_document_languages(with_fallback_ids(documents), model, config)
        .filter("NOT kept")
        .select("doc_id")
    )
    return drop_rejected(documents, materialize(rejected_ids, "rejected"))


def _prepare_inputs(
    df: DataFrame, id_col: str, content_col: str, **evidence: Column
) -> DataFrame:
    metadata = F.struct(
        F.col(id_col).cast("bigint").alias("id"),
        *(value.alias(name) for name, value in evidence.items()),
    )
    return df.select(metadata.alias("about"), F.col(content_col).alias("content"))


def _with_text_scores(
    df: DataFrame, model: LanguageModel, extract_text: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace ``content`` with ``n_words`` and ``text_scores``. The last score is 0, for the unknown language."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_texts(batch: pa.RecordBatch) -> list:
        scores, n_words = broadcast_model.value.log_likelihoods(
            extract_text(batch["content"])
        )
        scores = np.pad(scores, ((0, 0), (0, 1)))
        return [
            batch["about"],
            n_words,
            pa.FixedSizeListArray.from_arrays(scores.reshape(-1), scores.shape[1]),
        ]

    schema = f"about {df.schema['about'].dataType.simpleString()}, n_words bigint, text_scores array<double>"
    return map_chunks(df, score_texts, schema).select(
        "about.*", "n_words", "text_scores"
    )


def _fuse_scores(
    scored_df: DataFrame, model: LanguageModel, config: FusionConfig
) -> DataFrame:
    classes = [*model.languages, UNKNOWN_LANGUAGE]
    language_by_tld = {
        tld: language
        for language, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    }
    tld_language = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(language_by_tld)), F.lit(list(language_by_tld.values()))
        ),
        "suffix",
    )
    log_likelihoods = _add_log_likelihood(
        F.col("text_scores"), classes, F.col("declared"), config.declared_accuracy
    )
    log_likelihoods = _add_log_likelihood(
        log_likelihoods, classes, tld_language, config.suffix_accuracy
    )
    row_probs = F.when(F.col("n_words") > 0, _softmax(log_likelihoods)).alias("own")
    row_probs_df = materialize(
        scored_df.select("id", "host", "site", row_probs), "beliefs"
    )

    def sum_elementwise(array_col: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(array_col)[index]), F.lit(0.0))
                for index in range(len(classes))
            )
        )

    host_totals = materialize(
        row_probs_df.groupBy("site", "host").agg(
            sum_elementwise("own").alias("of_host")
        ),
        "hosts",
    )
    site_totals = host_totals.groupBy("site").agg(
        sum_elementwise("of_host").alias("of_site")
    )
    global_totals = F.lit(host_totals.agg(sum_elementwise("of_host")).first()[0])
    host_site_totals = skew_join(host_totals, site_totals, ["site"], "host").drop(
        "site"
    )

    prior = F.array_repeat(F.lit(1 / len(classes)), len(classes))
    for level_totals in (global_totals, F.col("of_site"), F.col("of_host")):
        leave_one_out = F.zip_with(
            level_totals,
            "own",
            lambda total, row_prob: F.greatest(total - row_prob, F.lit(0.0)),
        )
        prior = _normalize(
            F.zip_with(
                leave_one_out,
                prior,
                lambda count, parent_prob: count + config.prior_strength * parent_prob,
            )
        )
    posterior = F.col("posterior")
    best_language = F.element_at(
        F.lit(classes), F.array_position(posterior, F.array_max(posterior)).cast("int")
    )
    allowed_languages = (
        model.languages if config.languages is None else config.languages
    )
    return (
        skew_join(row_probs_df, host_site_totals, ["host"], "id")
        .select(
            "id",
            _normalize(
                F.zip_with(
                    "own", prior, lambda row_prob, prior_prob: row_prob * prior_prob
                )
            ).alias("posterior"),
        )
        .select(
            "id",
            F.coalesce(best_language, F.lit(UNKNOWN_LANGUAGE)).alias("language"),
            F.coalesce(F.round(F.array_max(posterior), 6), F.lit(0.0)).alias(
                "confidence"
            ),
        )
        .withColumn(
            "kept",
            F.col("language").isin(*allowed_languages)
            & (F.col("confidence") >= config.min_confidence),
        )
    )


def _add_log_likelihood(
    scores: Column, classes: list[str], label: Column, accuracy: float
) -> Column:
    """Add the log-likelihood of a noisy label with the given ``accuracy`` and uniform errors over the other classes."""
    log_odds = math.log(accuracy * max(len(classes) - 1, 1) / (1 - accuracy))
    return F.zip_with(
        scores,
        F.lit(classes),
        lambda score, name: score + F.when(name == label, log_odds).otherwise(0.0),
    )


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalize(let(scores, exponentiate))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)
