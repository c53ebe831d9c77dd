"""Round-trip tests for WARC archives, and tests for index ordering against a reference sort."""

import gzip
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm import warc
from shelfwatch.llm.queries import archived_pages
from shelfwatch.llm.run_merge import merge_runs
from shelfwatch.llm.warc import read_index, read_records, url_key, write_collection
from shelfwatch.llm.warc_records import Capture, decode_record, encode_record
from tests.llm.samples import create_df_with_conflicting_columns, generate_random_text
from tests.support import (
    timestamp_at,
    evaluate_column_function,
    collect_dicts,
    read_input_records,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def reference_warc_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        original_id = (
            max(matching_ids)
            if len(payload) >= 1000 and page_id is not None
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_keys(spark):
    expected = {
        "https://www.Shop.example:443/A?b=1&a=2#c": "example,shop)/a?a=2&b=1",
        "http://user@m.shop.example:8080/x/": "example,shop,m:8080)/x",
        "http://shop.example": "example,shop)/",
        "nonsense": ")/nonsense",
    }
    assert evaluate_column_function(spark, url_key, expected) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    payloads = [
        None,
        "",
        fake_boundary,
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        generate_random_text(1, 600_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nInjected: 1",
        *(f"http://b.example/é{i}" for i in range(6)),
    ]
    pages = [
        *zip(range(-6, 3), urls, payloads),
        (0, urls[6], payloads[6]),
        (0, "u", "other"),
        (None, "u", "é" * 500),
    ]
    index_df = write_collection(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages), str(tmp_path)
    )

    stored_rows = collect_dicts(read_records(index_df, str(tmp_path)))
    assert sorted(
        (tuple(map(row.get, COLUMNS)) for row in stored_rows), key=repr
    ) == sorted(reference_warc_records(pages), key=repr)
    assert {row["payload"] for row in stored_rows} == {
        None,
        *((html or "").encode() for *_, html in pages),
    }

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    record_types = []
    while content:
        headers, content = content.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", headers)[1])
        assert (
            headers.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        record_types.append(re.search(rb"WARC-Type: (\w+)", headers)[1])
        content = content[length + 4 :]
    assert (
        record_types[0],
        record_types.count(b"response"),
        record_types.count(b"revisit"),
    ) == (b"warcinfo", 9, 3)


def test_capture_histories_are_ordered_across_shards(spark, tmp_path, slice_rows):
    slice_rows(40)
    pages = [
        (
            page_id,
            f"http://www.site{page_id % 7 * (page_id % 2)}.example/",
            f"v{page_id // 100}",
            timestamp_at(hours=page_id // 3),
        )
        for page_id in range(600)
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, PAGES_SCHEMA + ", seen timestamp", pages[::-1]
    )
    write_collection(pages_df, str(tmp_path), F.col("seen"), shard_lines=50)
    index_df = read_index(spark, str(tmp_path))
    sorted_pages = sorted(pages, key=lambda page: (page[1], page[3], page[0]))
    assert collect_sorted_tuples(
        read_records(index_df, str(tmp_path)), "position", "page_id"
    ) == list(enumerate(p[0] for p in sorted_pages))

    hot_key_pages = [page for page in sorted_pages if "site0" in page[1]]
    expected = [
        (
            i + 1,
            f"{page[3]:%Y%m%d%H%M%S}",
            page[2] != hot_key_pages[i - 1][2] if i else None,
        )
        for i, page in enumerate(hot_key_pages)
    ]
    assert (
        collect_sorted_tuples(
            index_df.filter("url_key = 'example,site0)/'"),
            "capture_no",
            "timestamp",
            "changed",
        )
        == expected
    )


def test_decode_rejects_corrupt_records():
    member, _ = encode_record(Capture(1, "u", "2025-01-01T00:00:00Z"), b"payload")
    for corrupt_member in (
        member[:-5],
        gzip.compress(gzip.decompress(member).replace(b"\npayload", b"\nPAYLOAD")),
    ):
        with pytest.raises(ValueError):
            decode_record(corrupt_member)


def test_empty_table(spark, tmp_path):
    assert (
        collect_dicts(
            read_records(
                write_collection(
                    create_df_with_conflicting_columns(spark, PAGES_SCHEMA, []),
                    str(tmp_path),
                ),
                str(tmp_path),
            )
        )
        == []
    )


def test_sample_pages(spark, data_dir):
    pages = [tuple(row.values()) for row in read_input_records(data_dir, "pages")]
    assert collect_sorted_tuples(archived_pages(spark, data_dir), *COLUMNS) == sorted(
        reference_warc_records(pages)
    )
