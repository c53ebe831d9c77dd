"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from shelfwatch.llm import tables
from shelfwatch.llm.tables import CORPUS_TABLES
from tests.llm.samples import (
    checksum,
    create_df_with_conflicting_columns,
    validate_and_count_sequences,
    replace_random_words,
    reference_duplicate_clusters,
    reference_token_ids,
    reference_contamination_hits,
)
from tests.support import (
    collect_dicts,
    read_input_records,
    create_df,
    collect_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)
# Synthetic address for testing.
EMAIL_ADDRESS = "ann@shop.example"


@pytest.fixture(scope="module")
def rows(data_dir):
    benchmark_items = [
        tuple(item.values()) for item in read_input_records(data_dir, "benchmark")
    ]
    sample = [
        (row["doc_id"], row["text"])
        for row in read_input_records(data_dir, "documents")
    ]
    uncontaminated_ids = {
        doc_id
        for doc_id, _, hit, _ in reference_contamination_hits(
            sample[:100], benchmark_items
        )
        if not hit
    }
    eligible_texts = [
        text
        for doc_id, text in sample
        if doc_id in uncontaminated_ids and not re.search(r"\d|AKIA", text)
    ]
    first, second = sorted(
        set(eligible_texts), key=lambda text: len(set(text.split()))
    )[-1:-21:-19]
    texts = [
        first,
        first,
        replace_random_words(first, 1, 2),
        None,
        "",
        f"{benchmark_items[0][1]} {benchmark_items[1][1]}",
        f"{second} {EMAIL_ADDRESS}",
    ]
    base_rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    return [
        *base_rows,
        base_rows[0],
        (None, " ".join(second.split()[::-1] * 200), "en", "web", 1),
    ]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {3, 4}),
        ("near_dedup", {1, 2}),
        ("decontamination", {5}),
        ("pii", set()),
    ],
)
def test_stage_drops_only_expected_rows(spark, data_dir, rows, name, dropped):
    result_df = STAGES[name](
        spark,
        create_df_with_conflicting_columns(spark, CORPUS_TABLES["documents"], rows),
        data_dir,
    )
    assert result_df.dtypes == create_df(spark, CORPUS_TABLES["documents"]).dtypes
    actual = collect_sorted_tuples(result_df)
    expected = sorted((row for row in rows if row[0] not in dropped), key=repr)
    if name == "pii":
        (_, text, _, _, n_chars), (_, original, *_) = actual.pop(-2), expected.pop(-2)
        assert (
            EMAIL_ADDRESS not in text
            and text.startswith(original.removesuffix(EMAIL_ADDRESS))
            and n_chars == len(text)
        )
    assert actual == expected


@pytest.mark.parametrize(
    ("name", "rejected"), [("language_id", 4), ("decontamination", 5)]
)
def test_rows_with_null_ids_are_filtered_independently(
    spark, data_dir, rows, name, rejected
):
    valid_row, rejected_row = ((None, *rows[index][1:]) for index in (0, rejected))
    assert collect_sorted_tuples(
        STAGES[name](
            spark,
            create_df_with_conflicting_columns(
                spark, CORPUS_TABLES["documents"], [valid_row, rejected_row]
            ),
            data_dir,
        )
    ) == [valid_row]


def test_last_stage_packs_every_row(spark, data_dir, rows):
    pieces = collect_dicts(
        STAGES["packing"](
            spark,
            create_df_with_conflicting_columns(spark, CORPUS_TABLES["documents"], rows),
            data_dir,
        )
    )
    assert sum(piece["piece"] == 0 for piece in pieces) == len(
        rows
    ) and validate_and_count_sequences(pieces, 2048)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_table(spark, data_dir, name):
    assert (
        collect_dicts(
            STAGES[name](spark, create_df(spark, CORPUS_TABLES["documents"]), data_dir)
        )
        == []
    )


def test_id_filters_match_with_and_without_broadcast(spark, monkeypatch):
    documents_df = create_df(spark, "doc_id bigint", [(1,), (2,), (None,)])
    ids_df = create_df(spark, "doc_id bigint", [(2,), (None,)])
    for threshold in (0, 10):
        monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", threshold)
        assert collect_sorted_tuples(tables.drop_ids(documents_df, ids_df)) == [(1,)]
        assert collect_sorted_tuples(tables.keep_ids(documents_df, ids_df)) == [
            (2,),
            (None,),
        ]


def test_pipeline_writes_training_data_and_cleans_up_checkpoints(
    spark, data_dir, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_records(data_dir, "documents")
    }
    benchmark_items = [
        tuple(item.values()) for item in read_input_records(data_dir, "benchmark")
    ]
    deduplicated_ids = {
        doc_id
        for doc_id, *_, is_kept in reference_duplicate_clusters(texts, 5)
        if is_kept
    }
    expected_ids = deduplicated_ids - {
        doc_id
        for doc_id, _, hit, _ in reference_contamination_hits(
            texts.items(), benchmark_items
        )
        if hit
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*/"))
    pieces = collect_dicts(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    assert set(checkpoint_dir.glob("*/*/")) == existing_checkpoints
    mismatched_ids = {piece["doc_id"] for piece in pieces} ^ expected_ids
    assert (
        validate_and_count_sequences(pieces, 2048)
        and len(mismatched_ids) < 20
        and all(len(texts[doc_id]) < 100 for doc_id in mismatched_ids)
    )

    cleaned_texts = {
        row["doc_id"]: row["text"] for row in read_input_records(tmp_path, "documents")
    }
    assert any(text != texts[doc_id] for doc_id, text in cleaned_texts.items())
    token_ids = dict(
        zip(
            cleaned_texts,
            reference_token_ids("byte_bpe_50k.json", cleaned_texts.values(), 0),
        )
    )
    sequences = dict(
        collect_sorted_tuples(
            corpus_pipeline.read_training_sequences(spark, str(tmp_path)),
            "sequence_id",
            "ids",
        )
    )
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece["ids_crc32"] == checksum(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        packed = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(packed)
