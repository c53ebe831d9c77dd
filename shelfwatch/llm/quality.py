"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

No shuffle or Python UDF is needed. Each text is tokenized once, and its cost is dominated by sorting its word
trigrams. The default thresholds are adapted from Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.binding import let

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for was on as are by this from
    le la les de des du et un une en que qui est dans pour par sur pas avec au
    der die das und den dem von zu mit sich auf für ist im nicht ein eine
    el los las del y se por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count from ``text_counts``, or on its ratio to the count named by ``per``.

    A ratio with a zero denominator passes, so a text with no lines violates no per-line rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true where ``counts`` violates this rule."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(~value.between(self.at_least, self.at_most), F.lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)

DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", at_least=0.8),
    QualityRule("capitals", "n_capital_words", per="n_words", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("unfinished_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    base_rules: Sequence[QualityRule] = BASE_RULES,
) -> DataFrame:
    """Evaluate the quality rules against the full ``text`` of each row.

    Returns ``doc_id``, the counts from ``text_counts``, ``base_failed`` (a base rule failed), ``kept`` (all rules
    passed) and ``broken_rules`` (the names of the failed rules).

    A null or empty text has no words and fails as too short; there is no maximum length. Bounds are inclusive. Each
    input row produces exactly one output row, including duplicates and rows with a null id, so empty input produces
    none. Other input columns are ignored, regardless of their names.
    """

    def get_failed_rules(counts: Column, rule_set: Sequence[QualityRule]) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rule_set)
        )
        return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())

    counts = F.col("counts")
    with_counts = documents.select(
        "doc_id", text_counts(F.coalesce("text", F.lit("")), stop_words).alias("counts")
    )
    failed_rules = get_failed_rules(counts, [*base_rules, *rules])
    return with_counts.select(
        "doc_id",
        "counts.*",
        (F.size(get_failed_rules(counts, base_rules)) > 0).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        failed_rules.alias("broken_rules"),
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that quality rules can reference.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are not counted.
    """

    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(
        words: Column, non_lowercase_words: Column, lines: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_letter_words": F.size(words)
            - count_if(non_lowercase_words, _has_no_letter),
            "n_capital_words": count_if(
                non_lowercase_words,
                lambda word: word.rlike(r"^\P{L}*+\p{Lu}{2}\P{Ll}*+\z"),
            ),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_word_variants)),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_if(
                lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z")
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def build_counts_from_words(words: Column) -> Column:
        # Most words start with a lowercase ASCII letter, so they can skip the letter and uppercase regex checks.
        parts = F.struct(
            F.filter(words, lambda word: ~word.between("a", "z~")).alias("unusual"),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ).alias("lines"),
        )
        return let(
            parts,
            lambda bound_parts: build_counts(
                words, bound_parts.unusual, bound_parts.lines
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_WORD_CHARACTER + "+"), 0),
        build_counts_from_words,
    )


def _has_no_letter(word: Column) -> Column:
    return ~word.between("A", "Z~") & ~word.rlike(r"\p{L}")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. All trigrams are first sorted as integers, with a hash in the high bits
    and the position in the low bits. Only the few with a duplicate hash are then sorted as text, which rules out hash
    collisions and makes the count exact.
    """

    def find_duplicates(
        values: Column, are_equal: Callable[[Column, Column], Column]
    ) -> Column:
        def keep_adjacent_duplicates(ordered: Column) -> Column:
            def is_duplicate(value: Column, index: Column) -> Column:
                return are_equal(value, F.get(ordered, index - 1)) | are_equal(
                    value, F.get(ordered, index + 1)
                )

            return F.filter(ordered, is_duplicate)

        return let(F.sort_array(values), keep_adjacent_duplicates)

    def encode_trigram(word: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(word, F.get(words, start + 1), F.get(words, start + 2)), 32
            )
            + start
        )

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, 3)).alias("phrase"),
            start.alias("start"),
        )

    # The last two words start incomplete trigrams, which cannot match any other.
    candidates = find_duplicates(
        F.transform(words, encode_trigram),
        lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0,
    )
    duplicates = find_duplicates(
        F.transform(candidates, decode_trigram), lambda a, b: a.phrase == b.phrase
    )
    positions = F.transform(
        duplicates,
        lambda trigram: F.array(trigram.start, trigram.start + 1, trigram.start + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
