"""Tests for quality rules against a pure-Python reference implementation."""

import re
from collections import Counter

from shelfwatch.llm.quality import QualityRule, apply_quality_rules
from shelfwatch.llm.queries import document_quality
from shelfwatch.llm.tables import read_corpus
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HIGH_QUALITY_TEXT = " ".join(f"the word{i} item{i}" for i in range(40))


def reference_quality_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_long_and_duplicate_rows_match_reference(spark):
    text_at_thresholds = "z " * 25 + " ".join(f"u{i}" for i in range(25))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(1, 60_000, 40),
                text_at_thresholds,
                "z " + text_at_thresholds,
            ]
        ),
        (3, "one"),
    ]
    result_df = apply_quality_rules(documents(spark, [*rows, (None, "x")]))
    assert collect_sorted_tuples(result_df, *BASE_COLUMNS) == [
        *sorted(reference_quality_counts(*row) for row in rows),
        reference_quality_counts(None, "x"),
    ]
    assert [
        reference_quality_counts(0, text)[-1]
        for text in (text_at_thresholds, "z " + text_at_thresholds)
    ] == [False, True]


def test_each_rule_flags_matching_low_quality_text(spark):
    lines = [f"the word{i} item{i}" for i in range(40)]
    failing_text_by_rule = {
        "word_length": HIGH_QUALITY_TEXT.replace("word", "word" * 9),
        "symbols": HIGH_QUALITY_TEXT.replace("word", "#word"),
        "few_letters": HIGH_QUALITY_TEXT.replace("word", ""),
        "capitals": HIGH_QUALITY_TEXT.upper(),
        "few_stop_words": HIGH_QUALITY_TEXT.replace("the", "thy"),
        "repeated_lines": "\nagain\nanew\n".join(
            f"word{i} the item{i}" for i in range(40)
        ),
        "bullet_lines": "\n".join(f"- {line} more{line[8:]}" for line in lines),
        "unfinished_lines": "...\n".join(lines),
    }
    result_df = apply_quality_rules(
        documents(spark, enumerate([HIGH_QUALITY_TEXT, *failing_text_by_rule.values()]))
    )
    expected = [
        (0, True, []),
        *(
            (doc_id, False, [name])
            for doc_id, name in enumerate(failing_text_by_rule, 1)
        ),
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "kept", "broken_rules") == expected
    )


def test_custom_and_empty_rule_sets(spark):
    documents_df = documents(spark, [(1, HIGH_QUALITY_TEXT)])
    assert collect_sorted_tuples(
        apply_quality_rules(
            documents_df, [QualityRule("long", "n_words", at_most=100)]
        ),
        "broken_rules",
    ) == [(["long"],)]
    assert collect_sorted_tuples(
        apply_quality_rules(documents_df, [], base_rules=[]), "kept"
    ) == [(True,)]


def test_empty_table(spark):
    assert collect_dicts(apply_quality_rules(documents(spark, []))) == []


def test_sample_matches_reference_counts_and_labels(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row for row in collect_dicts(document_quality(spark, data_dir))
    }
    for row in read_input_records(data_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_quality_counts(row["doc_id"], row["text"])
    labels = [
        label
        for label in read_input_records(data_dir, "labels")
        if results_by_id[label["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        results_by_id[label["doc_id"]]["kept"] == bool(label["quality"])
        for label in labels
    ) > 0.9 * len(labels)


def test_plan_has_no_python_udfs_or_shuffles(spark, data_dir, capsys):
    apply_quality_rules(read_corpus(spark, data_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert "struct<doc_id:bigint,text:string>" in plan
