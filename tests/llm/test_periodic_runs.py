"""Periodic runs against a search that tries every period."""

import random
import time
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.periodic_runs import collapse_periodic_runs, find_runs
from shelfwatch.llm.queries import periodic_run_digests
from shelfwatch.llm.suffix_arrays import SuffixArray
from shelfwatch.llm.tables import read_corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_run_digests,
    reference_periodic_runs,
    generate_random_text,
    split_raw_words,
)
from tests.support import (
    collect_dicts,
    read_input_records,
    create_df,
    collect_sorted_tuples,
)

REPEATED_PATTERNS = st.tuples(
    st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)
).map(lambda loop: loop[0] * loop[1])
SEQUENCES = st.tuples(st.lists(REPEATED_PATTERNS, max_size=5), st.integers(1, 3)).map(
    lambda nest: sum(nest[0], []) * nest[1]
)


def add_sentinels(symbols) -> np.ndarray:
    return np.array([-1, *symbols, -2])


def find_run_tuples(symbols) -> list[tuple]:
    return [
        (start - 1, length, period)
        for start, length, period in find_runs(add_sentinels(symbols)).T.tolist()
    ]


def fibonacci_word(length: int) -> list[int]:
    """The sequence with the most deeply nested runs."""
    word, before = [0, 1], [0]
    while len(word) < length:
        word, before = word + before, word
    return word[:length]


@settings(deadline=None, database=None, max_examples=200)
@given(SEQUENCES)
def test_suffixes_and_common_prefixes_equal_a_plain_sort(sequence):
    symbols = add_sentinels(sequence).tolist()
    index = SuffixArray.of(np.array(symbols))
    starts = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    common = [
        len(commonprefix([symbols[one:], symbols[other:]]))
        for one, other in pairwise(starts)
    ]
    assert (index.starts.tolist(), index.common.tolist()) == (starts, [0, *common])


@settings(deadline=None, database=None, max_examples=600)
@given(SEQUENCES)
def test_all_runs_are_found_once(sequence):
    assert find_run_tuples(sequence) == reference_periodic_runs(sequence, 2, 2)


def test_dense_runs_are_found_in_small_slabs_too(monkeypatch):
    for module in ("periodic_runs", "suffix_arrays"):
        monkeypatch.setattr(f"shelfwatch.llm.{module}.SLAB_CELLS", 50)
    for sequence in (
        fibonacci_word(2000),
        random.Random(1).choices([0, 1], k=2000),
        [0] * 500,
    ):
        assert find_run_tuples(sequence) == reference_periodic_runs(sequence, 2, 2)


@pytest.mark.parametrize("period", [1, 2, 997, 100_000])
def test_a_huge_loop_takes_about_linear_time(period):
    started = time.process_time()
    assert find_run_tuples(np.arange(400_000) % period) == [(0, 400_000, period)]
    assert time.process_time() - started < 20


def test_collapsing_keeps_the_first_period_and_all_other_white_space(spark):
    texts = [
        " Start:\n\nha  ha ha\tha ha ha\nend. ",
        "a b a b a b a b a c",
        "a b a b a b a c x x x x x",
        "x x x x x x y " * 4,
        "A a A a a A",
    ]
    found = sorted(
        collect_dicts(collapse_periodic_runs(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in found] == [
        " Start:\n\nha\nend. ",
        "a b c",
        texts[2],
        "x y ",
        texts[4],
    ]
    nested = [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    assert [[tuple(run.values()) for run in row["runs"]] for row in found] == [
        [(1, 6, 1)],
        [(0, 9, 2)],
        [],
        nested,
        [],
    ]


def test_odd_rows_ties_and_runs_that_meet_at_the_ends_of_texts(spark):
    chance = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a a a a"] * 9,
        "a " * 8 + "b c " * 4,
        "é x\x0b😀\x0c" * 5,
        "a " * 6 + "b a " * 4,
    ]
    texts += [" ".join(chance.choices("ab", k=300)) for _ in range(30)]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "x " * 7)]
    expected = [
        reference_run_digests(doc_id, split_raw_words(text)) for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(periodic_run_digests(documents(spark, rows))) == expected
    )


def test_a_long_period_at_the_end_of_a_long_text(spark):
    start = generate_random_text(1, 300_000)
    loop = generate_random_text(2, 20_000)
    (row,) = collect_dicts(
        collapse_periodic_runs(documents(spark, [(1, " ".join([start, *[loop] * 4]))]))
    )
    assert (
        row["runs"] == [{"start": 300_000, "length": 80_000, "period": 20_000}]
        and row["text"] == f"{start} {loop}"
    )


def test_other_limits_and_empty_table(spark):
    found = collapse_periodic_runs(
        documents(spark, [(1, "so so it goes it goes"), (2, None)]), 2, 2
    )
    assert collect_sorted_tuples(found, "doc_id", "n_words", "text") == [
        (1, 6, "so it goes"),
        (2, 0, None),
    ]
    assert collect_dicts(periodic_run_digests(documents(spark, []))) == []
    with pytest.raises(ValueError):
        collapse_periodic_runs(documents(spark, []), min_periods=1)


def test_columns_of_any_name_and_type_are_kept_without_a_join(spark):
    schema = "doc_id string, `a.b` array<int>, `c``d` struct<e: double>, RUNS int, carried_0 int, text string"
    rows = create_df(
        spark,
        schema,
        [
            ("one", [1, None], (0.5,), 7, 8, "ha " * 9),
            ("two", None, None, None, None, None),
        ],
    )
    found = collapse_periodic_runs(rows, keys=rows.columns)
    assert found.columns == [
        "doc_id",
        "a.b",
        "c`d",
        "carried_0",
        "n_words",
        "runs",
        "text",
    ]
    assert sorted(found.collect()) == [
        ("one", [1, None], (0.5,), 8, 9, [(0, 9, 1)], "ha "),
        ("two", None, None, None, 0, [], None),
    ]
    assert collect_sorted_tuples(
        collapse_periodic_runs(rows, keys=[]).drop("runs")
    ) == [(0, None), (9, "ha ")]


def test_sample_documents(spark, data_dir):
    rows = read_input_records(data_dir, "documents")
    expected = sorted(
        reference_run_digests(row["doc_id"], split_raw_words(row["text"]))
        for row in rows
    )
    assert (
        collect_sorted_tuples(
            periodic_run_digests(read_corpus(spark, data_dir, "documents"))
        )
        == expected
    )
