"""Character trigram language models for scoring the likelihood of whole texts.

Likelihoods are relative to a unigram background model. Text in a language that is absent from the training data
fits the background better than any trained model, so it is classified as unknown.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tasks import map_partitions
from shelfwatch.llm.words import Words, make_lowercase_table, mix64
from shelfwatch.operators.picks import top_n_per_key

DEFAULT_SAMPLE_SIZE = 1000
MAX_LANGUAGES = 200

_NUM_BUCKETS = 1 << 17
_LETTERS = make_lowercase_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
_SPACE = ord(" ")
# Represents any character. Substituting it for an n-gram's last character gives the feature for its context.
_WILDCARD_CODE_POINT = (1 << 21) - 1
# Pseudo-count given to the next lower-order estimate.
_SMOOTHING = 5.0
_UNSEEN_CHAR_PROBABILITY = 1 / 4096
# Expected fraction of foreign words in a text, such as names and quotations.
_FOREIGN_WORD_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram counts: ``counts[bucket, i]`` is the frequency of that bucket's n-grams in ``languages[i]``."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(
        cls, training_df: DataFrame, sample_size: int = DEFAULT_SAMPLE_SIZE
    ) -> "LanguageModel":
        """Train on the full ``text`` of at most ``sample_size`` rows per ``lang``, sampled by hash.

        Rows with a null label are ignored. If no row has a label, the model has no languages.
        """
        labelled_df = training_df.filter("lang IS NOT NULL").select(
            "lang", "text", F.xxhash64("doc_id", "text").alias("lot")
        )
        row_counts = dict(
            sorted(labelled_df.groupBy("lang").count().head(MAX_LANGUAGES + 1))
        )
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} labels.")
        languages = tuple(row_counts)
        counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
        if languages:
            # Only rows with the lowest hashes can be sampled, so filter out the rest before the shuffle.
            fractions = [
                (2 * sample_size + 50) / n_rows for n_rows in row_counts.values()
            ]
            fraction = F.map_from_arrays(F.lit(list(languages)), F.lit(fractions))[
                F.col("lang")
            ]
            sample_df = top_n_per_key(
                labelled_df.filter(F.col("lot") / 2.0**64 + 0.5 <= fraction),
                ["lang"],
                ["lot"],
                sample_size,
            )
            feature_counts = _count_features(sample_df, languages).toArrow()
            counts[
                feature_counts["bucket"].to_numpy(),
                feature_counts["language"].to_numpy(),
            ] = feature_counts["count"].to_numpy()
        return cls(languages, counts)

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language log-likelihood ratios against the background model, and its word count."""
        words = Words.split(texts, _LETTERS)
        scores = np.zeros((len(texts), len(self.languages)))
        if len(words.codes) and self.languages:
            has_words = words.counts > 0
            for language_index, word_scores in enumerate(
                self._word_scores(words.vocabulary).T
            ):
                scores[has_words, language_index] = np.add.reduceat(
                    word_scores[words.codes], words.offsets[:-1][has_words]
                )
        return scores, words.counts

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        features, word_starts = _extract_features(vocabulary)
        probs = np.float32(_UNSEEN_CHAR_PROBABILITY)
        probs_by_order = []
        for ngram_buckets, context_buckets in features:
            ngram_counts = self.counts.take(ngram_buckets, axis=0)
            context_counts = self.counts.take(context_buckets, axis=0)
            probs = (np.minimum(ngram_counts, context_counts) + _SMOOTHING * probs) / (
                context_counts + _SMOOTHING
            )
            probs_by_order.append(probs)
        background = (
            0.9 * probs_by_order[0].mean(axis=1, keepdims=True)
            + 0.1 * _UNSEEN_CHAR_PROBABILITY
        )
        log_ratios = np.add.reduceat(np.log(probs / background), word_starts).astype(
            np.float64
        )
        return np.logaddexp(
            log_ratios + math.log(1 - _FOREIGN_WORD_RATE), math.log(_FOREIGN_WORD_RATE)
        )


def _extract_features(
    vocabulary: pa.Array,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the n-gram and context hash buckets for every character and word end, and each word's start offset."""
    padded_text = (
        "  " + " ".join(pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False)) + " "
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    current = code_points[2:]
    previous = code_points[1:-1]
    is_word_start = previous == _SPACE
    second_previous = np.where(is_word_start, previous, code_points[:-2])

    def hash_to_bucket(key: np.ndarray) -> np.ndarray:
        return (mix64(key) & (_NUM_BUCKETS - 1)).view(np.int64)

    contexts = (
        np.zeros(1, np.uint64),
        previous << 21,
        second_previous << 42 | previous << 21,
    )
    return [
        (
            hash_to_bucket(context | current),
            hash_to_bucket(context | _WILDCARD_CODE_POINT),
        )
        for context in contexts
    ], np.flatnonzero(is_word_start)


def _count_features(sample_df: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    def count_features(batches):
        for batch in batches:
            for label in batch["lang"].unique():
                words = Words.split(
                    batch["text"].filter(pc.equal(batch["lang"], label)), _LETTERS
                )
                if not len(words.codes):
                    continue
                features, word_starts = _extract_features(words.vocabulary)
                word_counts = np.bincount(words.codes, minlength=len(word_starts))
                weights = np.repeat(
                    word_counts, np.diff(word_starts, append=len(features[0][0]))
                )
                bucket_arrays = (
                    np.broadcast_to(buckets, weights.shape)
                    for pair in features
                    for buckets in pair
                )
                counts = sum(
                    np.bincount(buckets, weights, _NUM_BUCKETS)
                    for buckets in bucket_arrays
                )
                nonzero_buckets = np.flatnonzero(counts)
                yield [
                    np.full(len(nonzero_buckets), languages.index(label.as_py())),
                    nonzero_buckets,
                    counts[nonzero_buckets],
                ]

    partial_counts = map_partitions(
        sample_df.select("lang", "text"),
        count_features,
        "language int, bucket int, count double",
    )
    return partial_counts.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )
