"""Tests for token IDs against the reference tokenizer, and round-trip tests for token files."""

import json
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_digest

from shelfwatch.llm import bit_packing
from shelfwatch.llm.queries import stored_token_ids
from shelfwatch.llm.token_files import TokenFile, read_token_files, write_token_files
from shelfwatch.llm.tokenizer import TOKEN_ID, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    generate_random_text,
)
from tests.support import collect_dicts, read_input_records, collect_sorted_tuples

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZéßÿ1 \n\t\r.,'=<| \u0085 　 ̸́日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()), 7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(spark, file_name):
    rng = np.random.default_rng(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        *("".join(rng.choice(FRAGMENTS, 12)) for _ in range(5000)),
    ]
    assert encode_to_lists(
        Vocabulary.load(spark, file_name), texts
    ) == reference_token_ids(file_name, texts, 7)
    assert encode_to_lists(Vocabulary.load(spark, file_name), [None, ""]) == [[7], [7]]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    spark, tmp_path, monkeypatch
):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert encode_to_lists(
        Vocabulary.load(spark, "spaced.json"), EDGE_CASE_TEXTS
    ) == reference_token_ids("spaced.json", EDGE_CASE_TEXTS, 7)


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 32))
def test_bit_packing_uses_minimal_bytes_and_round_trips(data, bits):
    values = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=150))
    packed = bit_packing.pack(np.array(values, TOKEN_ID), bits)
    expected_int = sum(value << bits * index for index, value in enumerate(values))
    assert packed == expected_int.to_bytes(-(-len(values) * bits // 8), "little")
    assert bit_packing.unpack(packed, bits, len(values)).tolist() == values


def test_bit_width_depends_on_vocabulary_size():
    assert [
        bit_packing.min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError):
        bit_packing.pack(np.array([8], TOKEN_ID), 3)


def test_edge_case_rows_round_trip_with_random_access(spark, tmp_path):
    tied_texts = sorted(
        "bcc",
        key=lambda text: int.from_bytes(
            xxh64_digest(text.encode(), seed=42), signed=True
        ),
    )
    rows = [
        (None, "first"),
        *((-5, text) for text in tied_texts),
        *enumerate([*EDGE_CASE_TEXTS, generate_random_text(1, 200_000)]),
    ]
    expected = reference_token_ids(WORD_BPE, [text for _, text in rows], 100_000)
    output_dir = str(tmp_path / "with space")
    manifest_df = write_token_files(
        documents(spark, rows[::-1]),
        output_dir,
        Vocabulary.load(spark, WORD_BPE),
        100_000,
        1000,
    )

    stored_rows = sorted(
        collect_dicts(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], TOKEN_ID).tolist() for row in stored_rows
    ] == expected
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(map(len, expected))
    )
    assert collect_sorted_tuples(
        read_token_files(spark, output_dir, (-5, 1)), "doc_id"
    ) == [(-5,), (-5,), (-5,), (0,), (1,)]

    content = bytearray(
        Path(
            output_dir, max(row["file"] for row in collect_dicts(manifest_df))
        ).read_bytes()
    )
    token_file = TokenFile(pa.BufferReader(content))
    start = token_file.token_offsets[-2]
    assert (
        token_file.bits,
        token_file.tokens(start + 1990, start + 3010).tolist(),
    ) == (17, expected[-1][1990:3010])
    content[0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(pa.BufferReader(content)).tokens(0, 1)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), output_dir, Vocabulary.load(spark, WORD_BPE), 1
        )


def test_rows_with_null_ids_are_distributed_across_files(spark, tmp_path):
    documents_df = documents(
        spark, [(None, generate_random_text(seed, 3)) for seed in range(800)]
    )
    manifest_df = write_token_files(
        documents_df, str(tmp_path), Vocabulary.load(spark, WORD_BPE), 1
    )
    document_counts = [
        count for (count,) in collect_sorted_tuples(manifest_df, "n_documents")
    ]
    assert sum(document_counts) == 800 and max(document_counts) < 200


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Vocabulary.load(spark, WORD_BPE), 1
    )
    assert collect_dicts(read_token_files(spark, str(tmp_path))) == []


def test_sample_documents(spark, data_dir):
    rows = sorted(
        read_input_records(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    all_ids = reference_token_ids(WORD_BPE, [row["text"] for row in rows], 1)
    starts = accumulate(map(len, all_ids), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), checksum(ids))
        for row, start, ids in zip(rows, starts, all_ids)
    ]
    assert collect_sorted_tuples(stored_token_ids(spark, data_dir)) == expected
