"""Small synthetic tables covering edge cases, and reference implementations of the operators."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    counts kept n_words words start length offset ids rank salt position size node label first digest doc id own host
    language key date payload segment number total rows listed_id component_id entities piece line
    term item value part share runs period fingerprint a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two  words\n",
    "a a a a",
    "no break space \u0085 next\x1cline",
    "Ünï ÜNÏ 日本語 😀 é ́x İstanbul ΟΔΟΣ",
    "it's  they'll\n\n\n<|endoftext|> a\n\n<|startoftext|>b 12,345.6 x=1;y!?",
    "#*$%&|<> \\ \x00 nul",
    "same line\nsame line\n \n \nsame line\r\nother",
]


def generate_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text. With a large vocabulary, texts from different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_df_with_conflicting_columns(spark, schema: str, rows):
    """Create a multi-partition DataFrame with extra columns that collide with intermediate and output column names."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra conflicting columns."""
    return create_df_with_conflicting_columns(spark, "doc_id bigint, text string", rows)


def reference_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def reference_token_ids(file_name: str, texts, eos_token_id: int) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]


def checksum(token_ids: list[int]) -> int:
    """Return the CRC-32 of token IDs encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def reference_duplicate_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    """Return (doc_id, shingle count, minimum ID in cluster, is representative) using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = reference_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    for index, left in enumerate(ids_by_size):
        for right in ids_by_size[index + 1 :]:
            if 100 * len(shingles[left]) < 80 * len(shingles[right]):
                break
            overlap = len(shingles[left] & shingles[right])
            if (
                100 * overlap
                >= 80 * (len(shingles[left]) + len(shingles[right]) - overlap)
                and clusters[left] is not clusters[right]
            ):
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    )


def reference_contamination_hits(rows, benchmark_items):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = reference_words(text, _ALPHANUMERIC_WORD)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = reference_words(text, _ALPHANUMERIC_WORD)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


def validate_and_count_sequences(packed_rows: list[dict], capacity: int) -> int:
    """Assert that each packed sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def reference_periodic_runs(
    words: list, min_words: int = 6, min_periods: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every periodic run, using a brute-force search."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        match_mask = np.concatenate(([0], word_ids[period:] == word_ids[:-period], [0]))
        bounds = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2) + (0, period)
        for start, stop in bounds[
            bounds[:, 1] - bounds[:, 0] >= max(min_words, min_periods * period)
        ].tolist():
            period_by_span.setdefault((start, stop - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_run_digests(doc_id: int | None, words: list[str]) -> tuple:
    """Return a document's run count, its longest run, and digests of all runs and of the text with runs collapsed."""
    runs = reference_periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        sha256(runs_csv),
        sha256(collapsed_text),
    )


def split_raw_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, preserving case."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
