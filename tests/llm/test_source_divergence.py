"""Tests for source divergence against a dense reference using Python integers, and against the equivalent SQL."""

import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.postings import merge_pages, term_frequencies
from shelfwatch.llm.queries import SOURCE_DIVERGENCES_SQL, source_divergences
from shelfwatch.llm.source_divergence import (
    DivergenceConfig,
    compute_source_divergence,
    smoothed_share,
)
from shelfwatch.llm.tasks import whole_groups
from shelfwatch.sources import workspace
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    reference_words,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "lang string, source string, text string"
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def reference_divergence_audit(rows, min_documents=10):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    document_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        term_counts[lang or ""][source or ""].update(
            reference_words(text, TERM_PATTERN)
        )
        document_frequencies[lang or ""].update(
            set(reference_words(text, TERM_PATTERN))
        )

    def compute_smoothed_shares(occurrences, vocabulary):
        total = sum(occurrences[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (occurrences[term] + 2) // total for term in vocabulary
        }

    def compute_term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, n_documents in document_frequencies[lang].items()
            if n_documents >= min_documents
        ]
        baseline_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_smoothed_shares(occurrences, vocabulary)
            for source, occurrences in counts_by_source.items()
        }
        for source, shares in shares_by_source.items():
            pair_divergences = {
                other_source: sum(
                    compute_term_divergence(
                        shares[term], shares_by_source[other_source][term]
                    )
                    for term in vocabulary
                )
                for other_source in shares_by_source
                if other_source != source
            }
            overrepresented_terms = (
                term
                for term in vocabulary
                if counts_by_source[source][term]
                and shares[term] > baseline_shares[term]
            )
            term_divergences = {
                term: compute_term_divergence(shares[term], baseline_shares[term])
                for term in overrepresented_terms
            }
            for part, values, limit in (
                ("pair", pair_divergences, None),
                ("term", term_divergences, 10),
            ):
                ranked = sorted(
                    (-value, item.encode(), item) for item, value in values.items()
                )[:limit]
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, _, item) in enumerate(ranked, 1)
                )


def generate_skewed_rows(n_rows: int, n_sources: int, n_words: int) -> list[tuple]:
    """Generate documents with skewed word frequencies, assigning a third of them to a single source."""
    rng = random.Random(n_rows)

    def generate_word(source_id: int) -> str:
        word_id = int(3000 ** rng.random()) + rng.choice([0, source_id])
        return str(word_id).translate(str.maketrans("0123456789", "abcdéFgh日😀"))

    source_ids = [rng.randrange(n_sources) if i % 3 else 0 for i in range(n_rows)]
    return [
        (
            rng.choice("aab"),
            f"s{source_id}",
            " ".join(generate_word(source_id) for _ in range(n_words)),
        )
        for source_id in source_ids
    ]


def test_handles_edge_cases_ties_and_languages_without_terms(spark):
    # These two characters sort in opposite orders in UTF-8 and UTF-16.
    tied_values = ["～", "😀"]
    rows = [
        (lang, source, text)
        for lang in (None, "", "en")
        for source in (None, *tied_values)
        for text in EDGE_CASE_TEXTS * 4
    ]
    rows += [
        ("en", "silent", None),
        ("en", "long", "Word " * 300_000),
        *[("en", "tied", " ".join(tied_values))] * 10,
    ]
    rows += [
        ("few", "a", "once"),
        ("few", "b", "12 34"),
        ("few", "c", None),
        *[("alone", "a", "x y y")] * 12,
    ]
    rows += [("edge", "a", "nine ten")] * 9 + [("edge", "b", "ten ten")]
    assert collect_sorted_tuples(
        compute_source_divergence(
            create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
        )
    ) == sorted(reference_divergence_audit(rows))


def test_results_do_not_depend_on_tiling_slicing_or_shuffle_joins(
    spark, slice_rows, monkeypatch
):
    rows = generate_skewed_rows(900, 30, 150)
    slice_rows(8)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("shelfwatch.llm.source_divergence._LEAST_TILE_POSTINGS", 500)
    divergence_df = compute_source_divergence(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        DivergenceConfig(min_documents=3, block_sources=7),
    )
    assert collect_sorted_tuples(divergence_df) == sorted(
        reference_divergence_audit(rows, 3)
    )


@pytest.mark.parametrize(
    ("block_bytes", "shard_bytes"), [(1, 1 << 30), (1 << 30, 1 << 30), (1, 1)]
)
def test_frequencies_do_not_depend_on_blocks_or_shards(
    spark, settings, monkeypatch, block_bytes, shard_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr("shelfwatch.llm.postings._INPUT_BYTES_PER_SHARD", shard_bytes)
    rows = generate_skewed_rows(1500, 40, 200)
    expected = Counter(
        (lang, term, source)
        for lang, source, text in rows
        for term in reference_words(text, TERM_PATTERN)
    )
    frequencies_df = term_frequencies(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        block_bytes=block_bytes,
    )
    actual = collect_sorted_tuples(
        frequencies_df, "lang", "term", "source", "occurrences", "term_id"
    )
    assert [(row[:3], row[3]) for row in actual] == sorted(expected.items())
    assert len({(row[0], row[-1]) for row in actual}) == len(
        {key[:2] for key in expected}
    )


def test_merge_buffers_one_page_per_run():
    runs = [
        [(b"%05d" % term, run, [], []) for term in range(run, 3000, run + 1)]
        for run in range(5)
    ]
    pages = sorted(
        run[start : start + 10] for run in runs for start in range(0, len(run), 10)
    )
    open_pages, max_open_pages = set(), 0

    def track_page(page_index, page):
        open_pages.add(page_index)
        yield from page
        open_pages.remove(page_index)

    merged = []
    for entry in merge_pages(track_page(*page) for page in enumerate(pages)):
        merged.append(entry[0])
        max_open_pages = max(max_open_pages, len(open_pages))
    assert (
        merged == sorted(entry[0] for run in runs for entry in run)
        and max_open_pages <= len(runs) + 1
    )


def test_shares_stay_exact_beyond_64_bits(spark):
    rows = [
        (count, 3 * count + 1, 7)
        for count in (0, 9_223_372_034, 9_223_372_035, 10**13 + 1, 10**18)
    ]
    counts_df = create_df(spark, "count bigint, total bigint, n_terms bigint", rows)
    shares_df = counts_df.select(
        "count", smoothed_share(F.col("count"), "total", "n_terms")
    )
    assert collect_sorted_tuples(shares_df) == [
        (count, 1 + 10**9 * (count + 2) // (total + 14)) for count, total, _ in rows
    ]


def test_empty_table(spark):
    assert (
        collect_dicts(
            compute_source_divergence(
                create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, [])
            )
        )
        == []
    )


def test_sample_documents_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(SOURCE_DIVERGENCES_SQL).fetchall())
    divergence_df = source_divergences(spark, data_dir)
    assert (
        divergence_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
        and collect_sorted_tuples(divergence_df) == expected
    )


def test_tiles_without_postings_do_not_accumulate_in_memory(
    spark, settings, monkeypatch
):
    def iter_size_checked_groups(chunks, key):
        for chunk in whole_groups(chunks, key):
            if len(chunk) > 40:
                raise MemoryError(f"{len(chunk)} rows were held at once.")
            yield chunk

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(
        "shelfwatch.llm.source_divergence.whole_groups", iter_size_checked_groups
    )
    no_terms_df = spark.range(60).selectExpr(
        "'en' AS lang", "string(id) AS source", "'42' AS text"
    )
    values = [
        row.value
        for row in compute_source_divergence(
            no_terms_df, DivergenceConfig(block_sources=2)
        ).collect()
    ]
    assert values == [0] * (60 * 59)
