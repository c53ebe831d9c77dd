"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Most tokenizers never merge across word boundaries, and words repeat heavily in a corpus. Texts are therefore
split into segments at word boundaries, only cache misses are tokenized, and Arrow gathers the results. If
splitting could change a tokenizer's output, whole texts are tokenized instead.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwatch.llm.tasks import get_or_create_cached
from shelfwatch.llm.words import array_from_bytes, flatten_bytes
from shelfwatch.sources import files

TOKEN_ID = np.dtype("<u4")
"""The dtype of token ids in binary columns. Decode them with ``numpy.frombuffer(ids, TOKEN_ID)``."""

_MAX_CACHED_PARTS = 500_000
_MAX_CACHED_PART_LENGTH = 48

# Pre-tokenizer split pattern used by common BPE vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_PLAIN_LETTERS}]+$"
_IS_ASCII_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in '!"#$%&()*+,-.:;=?' for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its vocabulary size (the maximum token id plus one)."""

    definition: Broadcast
    size: int

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the local path in ``TOKENIZER_DIR``."""
        folder = folder or "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
        definition = files.read_text(spark, f"{folder}/{file_name}")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), size)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts, appending ``end_id`` to each, and return the flattened token ids and per-text offsets.

        Nulls are treated as empty. No other special tokens are added, but a special token's string inside a text
        is encoded as that token, matching the library.
        """
        definition = self.definition.value
        ids, offsets = get_or_create_cached(
            definition, lambda: _Encoder(definition)
        ).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = array_from_bytes(
            data, boundaries, pa.large_string()
        ).dictionary_encode()
        ids, segment_offsets = flatten_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN_ID),
            segment_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up each distinct segment's token ids as one binary value, tokenizing any cache misses."""
        ids = pa.array(
            list(map(self._remembered.get, _as_bytes(segments))), pa.large_binary()
        )
        cache_misses = segments.filter(ids.is_null())
        new_ids = self._tokenize(cache_misses)
        # Evict the newest entries, since frequent words tend to be cached first.
        while len(self._remembered) > _MAX_CACHED_PARTS:
            for _ in range(_MAX_CACHED_PARTS // 4):
                self._remembered.popitem()
        is_cacheable = (
            pc.binary_length(cache_misses).to_numpy() <= _MAX_CACHED_PART_LENGTH
        )
        self._remembered.update(
            compress(
                zip(_as_bytes(cache_misses), _as_bytes(new_ids)), is_cacheable.tolist()
            )
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        """Tokenize segments, calling the model directly for plain words.

        Normalization and pre-tokenization dominate the runtime, and for plain words they reduce to a character mapping.
        """
        plain_mask = (
            pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        tokenize_word = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids, offsets = [], [0]
        for segment, is_plain in zip(
            segments.to_numpy(zero_copy_only=False), plain_mask.tolist()
        ):
            if is_plain:
                ids += map(get_id, tokenize_word(segment.translate(self._spelling)))
            else:
                ids += self._tokenizer.encode(segment, add_special_tokens=False).ids
            offsets.append(len(ids))
        return array_from_bytes(
            np.array(ids, TOKEN_ID), np.array(offsets) * TOKEN_ID.itemsize
        )

    @cached_property
    def _spelling(self) -> list[str | None]:
        """A ``str.translate`` table mapping plain letters and a leading space to their pre-tokenized form."""

        def preprocess(word: str) -> str:
            normalizer = self._tokenizer.normalizer
            [(piece, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer is not None else word
            )
            return piece

        char_map = {letter: preprocess(letter) for letter in _PLAIN_LETTERS} | {
            " ": preprocess(" a")[:-1] or None
        }
        return [char_map.get(chr(code_point)) for code_point in range(256)]


def _as_bytes(values: pa.Array) -> np.ndarray:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a space or newline follows non-whitespace, or punctuation follows a letter."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_end[2:-1] &= data[:-2] != 0xC2
    is_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter, is_punct = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_ASCII_LETTER, _IS_PUNCTUATION)
    )
    # A single newline between two words becomes its own segment.
    is_end[1:-1] |= (is_end[:-2] & (data[:-1] == 0x0A) & is_letter[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_end


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether every tokenizer step is known to process a word independently of the text after it."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def is_safe_normalizer(step: dict) -> bool:
        collapses_spaces = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_spaces

    def classify_pre_tokenizer(step: dict) -> str:
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]:
            return "words as bytes" if step.get("use_regex", True) else "bytes"
        is_split = (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["invert"]
            and step["behavior"] == "Removed"
        )
        return "words" if is_split else "other"

    def is_safe_added_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            bool(re.fullmatch(r"<[\w|/]+>", token["content"]))
            and not depends_on_context
        )

    step_types = [
        classify_pre_tokenizer(step)
        for step in get_steps(definition["pre_tokenizer"], "pretokenizers")
    ]
    return (
        all(map(is_safe_normalizer, get_steps(definition["normalizer"], "normalizers")))
        and step_types in (["words as bytes"], ["words"], ["words", "bytes"])
        and all(map(is_safe_added_token, definition["added_tokens"]))
    )
