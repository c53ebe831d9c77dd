"""Check that large URL files are split across tasks and parsed the same way as small files."""

import gzip
import random

import pytest

from shelfwatch.sources.url_files import read_url_files
from tests.support import SHOP_URL, collect_sorted_tuples

LINE_ENDS = [
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\f",
    "\x1c",
    "\x85",
    "\N{LINE SEPARATOR}",
]


def generate_file_text(seed: int, n_lines: int) -> str:
    rng = random.Random(seed)
    templates = ["{}", "{}", "\t{}\N{NO-BREAK SPACE}", "# {}", "", "\N{BOM}#{}é😀"]
    lines = (
        rng.choice(templates).format(f"{SHOP_URL}/{index}") for index in range(n_lines)
    )
    return "".join(line + rng.choice(LINE_ENDS) for line in lines) + "last"


def reference_url_rows(filename: str, text: str) -> list[tuple]:
    urls = [
        url for url in map(str.strip, text.splitlines()) if url[:1] not in ("", "#")
    ]
    return [(filename, pos, url) for pos, url in enumerate(urls, 1)]


def read(spark, input_dir, **options) -> list[tuple]:
    urls_df = read_url_files(spark, str(input_dir), **options)
    return collect_sorted_tuples(
        urls_df.selectExpr("url_decode(substring_index(file, '/', -1))", "pos", "url")
    )


@pytest.mark.parametrize("whole_file_bytes", [3, 1000, 1 << 30])
def test_positions_are_independent_of_file_splits(
    spark, tmp_path, settings, whole_file_bytes
):
    file_contents = {
        "a.txt": "\n\n" + generate_file_text(1, 3000),
        "b marked.txt": "\N{BOM}# kept\n" + generate_file_text(2, 3000),
        "c.txt": "\N{BOM}\n\n" + generate_file_text(3, 5),
        "d.txt": "# nothing\n" * 2000 + "x" * 9000 + "\nend\n",
        "e.txt": "",
        "f.txt.gz": "\N{BOM} a\n" + generate_file_text(4, 3000),
    }
    for filename, text in file_contents.items():
        (tmp_path / filename).write_bytes(
            gzip.compress(text.encode()) if filename.endswith(".gz") else text.encode()
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4001",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = [
        row
        for filename, text in file_contents.items()
        for row in reference_url_rows(filename, text)
    ]
    assert read(spark, tmp_path, whole_file_bytes=whole_file_bytes) == expected


def test_large_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, settings, measure
):
    text = "first\n" + generate_file_text(1, 800_000)
    (tmp_path / "huge.txt").write_bytes(text.encode())
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    with measure() as metrics:
        actual = read(spark, tmp_path)
    assert actual == reference_url_rows("huge.txt", text)
    assert (
        metrics.most_rows_read_by_a_task < len(actual) / 4
        and metrics.shuffled_rows < 100
    )
