"""Fingerprints for measuring how much of one text is contained in another, regardless of position.

A fingerprint is the set of a text's content-defined chunks. Each is encoded as a 64-bit chunk hash (``mark``): 48
bits of digest and 16 bits of byte length. The hashes are sorted and Base64-encoded, taking about a quarter of the
text's size. The *containment* of one fingerprint in another is the length-weighted fraction of its chunks that also
appear in the other. Fingerprints are comparable only if they were built with the same ``ChunkingConfig``.

Fingerprinting runs map-side. Only comparison against a whole collection shuffles, and it shuffles only chunk hashes.
"""

from base64 import b64decode, b64encode
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.gear_chunks import MAX_CHUNK_BYTES, ChunkingConfig
from shelfwatch.llm.tasks import map_chunks_with_passthrough, map_chunks, ship_package
from shelfwatch.llm.words import flatten_bytes, sorted_unique_per_segment
from shelfwatch.operators.slices import skew_join
from shelfwatch.sources.workspace import materialize

_CHUNK_HASH_DTYPE = np.dtype("<u8")


def fingerprint_documents(
    documents: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its ``text``. See ``compare_texts`` for edge cases."""
    return compare_texts(documents, [], keys, chunking)


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Compute the containment of each row's ``text`` in each of the text columns named in ``other_cols``.

    Returns the ``keys`` columns, the text's ``fingerprint``, a ``<name>_fingerprint`` for each of ``other_cols``, and
    then a ``near_<name>`` for each: the containment of ``text`` in that column, from 0 to 1.

    Null texts are treated as empty. An empty text has an empty fingerprint, which scores 1 against itself and 0 against
    any other. Long texts are never truncated, and equal texts have equal fingerprints. Each input row produces one
    output row, including duplicates and rows with null keys, so empty input returns no rows. Other input columns are
    ignored, and a result column replaces a key column of the same name.
    """
    text_cols = ["text", *other_cols]

    def compare_batch(batch: pa.RecordBatch) -> list:
        # Texts often repeat across rows or columns, so dictionary-encode them to chunk each only once per batch.
        encoded = (
            pa.concat_arrays([batch[name] for name in text_cols])
            .fill_null("")
            .dictionary_encode()
        )
        hash_sets = _Chunks.of(encoded.dictionary, chunking).sets()
        codes = encoded.indices.to_numpy().reshape(len(text_cols), -1)
        fingerprints = pa.array(
            [b64encode(hashes) for hashes in hash_sets], pa.string()
        )
        scores = (
            [_containment(hash_sets[i], hash_sets[j]) for i, j in zip(codes[0], row)]
            for row in codes[1:]
        )
        return [*map(fingerprints.take, codes), *scores]

    fields = [f"`{name}_fingerprint` string" for name in other_cols] + [
        f"`near_{name}` double" for name in other_cols
    ]
    return map_chunks_with_passthrough(
        df, keys, text_cols, compare_batch, ", ".join(["fingerprint string", *fields])
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Compute the containment of a stored ``fingerprint`` in ``other``, from 0 to 1. Nulls are treated as empty."""
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def contained(left: pa.Array, right: pa.Array) -> pa.Array:
        decoded = (
            (
                np.frombuffer(b64decode(encoded or ""), _CHUNK_HASH_DTYPE)
                for encoded in side.to_pylist()
            )
            for side in (left, right)
        )
        return pa.array(map(_containment, *decoded), pa.float64())

    return contained(fingerprint, other)


def containment_in_collection(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """Compute each document's containment in a whole collection, such as a new crawl's overlap with an old one.

    Both inputs need a ``fingerprint`` column but no text. Returns each ``doc_id`` in ``fingerprints`` with the total
    length of its distinct chunks (``chunk_bytes``), the length of those in the collection (``known_bytes``), and their
    ratio (``containment``). Documents are never compared pairwise, and skewed chunk hashes are spread across tasks.

    A null or empty fingerprint has zero bytes and containment 0. Rows with the same id, including null, are summed into
    one row. Duplicates in the collection have no effect, an empty collection matches nothing, and other columns are
    ignored.
    """
    doc_hashes = materialize(_explode_chunk_hashes(fingerprints), "marks")
    known_hashes = (
        _explode_chunk_hashes(
            collection.select("fingerprint", F.lit(0).alias("doc_id"))
        )
        .select("mark")
        .distinct()
    )
    length = F.col("mark").bitwiseAND(MAX_CHUNK_BYTES)
    return (
        skew_join(
            doc_hashes,
            known_hashes.withColumn("known_length", length),
            ["mark"],
            "place",
            "left",
        )
        .groupBy("doc_id")
        .agg(
            F.sum(length).alias("chunk_bytes"),
            F.sum(F.zeroifnull("known_length")).alias("known_bytes"),
        )
        .withColumn(
            "containment", F.zeroifnull(F.try_divide("known_bytes", "chunk_bytes"))
        )
    )


def chunk_spans(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk with its ``doc_id``, ``start`` and ``length`` in UTF-8 bytes, and hash (``mark``).

    A row's chunks cover its entire ``text``. Null or empty texts produce no chunks, and duplicate rows produce
    duplicate chunks.
    """

    def compute_spans(batch: pa.RecordBatch) -> list:
        chunks = _Chunks.of(batch["text"], chunking)
        row_idx = np.repeat(np.arange(len(batch)), np.diff(chunks.offsets))
        starts = chunks.bounds[:-1] - chunks.bounds[chunks.offsets[row_idx]]
        return [
            batch["doc_id"].take(row_idx),
            starts,
            np.diff(chunks.bounds),
            chunks.marks.view(np.int64),
        ]

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return map_chunks(
        texts, compute_spans, "doc_id bigint, start bigint, length bigint, mark bigint"
    )


@dataclass(frozen=True)
class _Chunks:
    """Chunk hashes and byte ``bounds`` for a batch of texts. Text ``i`` has chunks ``offsets[i]:offsets[i + 1]``."""

    marks: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunking: ChunkingConfig) -> "_Chunks":
        data, text_bounds = flatten_bytes(texts)
        bounds = chunking.bounds(data, text_bounds)
        content = data.tobytes()
        digests = np.array(
            [
                xxh3_64_intdigest(content[start:stop])
                for start, stop in pairwise(bounds.tolist())
            ],
            _CHUNK_HASH_DTYPE,
        )
        hashes = digests << MAX_CHUNK_BYTES.bit_length() | np.diff(bounds).astype(
            _CHUNK_HASH_DTYPE
        )
        return cls(hashes, bounds, np.searchsorted(bounds, text_bounds))

    def sets(self) -> list[np.ndarray]:
        """Return the sorted, distinct chunk hashes of each text."""
        hashes, offsets = sorted_unique_per_segment(
            self.marks.astype(_CHUNK_HASH_DTYPE), self.offsets
        )
        return [hashes[start:stop] for start, stop in pairwise(offsets.tolist())]


def _explode_chunk_hashes(fingerprints: DataFrame) -> DataFrame:
    """Explode to one row per ``doc_id`` and ``mark``, adding ``place`` to spread skewed hashes even if ids are null."""

    def decode_batch(batch: pa.RecordBatch) -> list:
        # Emit one zero-length chunk for an empty fingerprint so its row is not dropped.
        buffers = [
            b64decode(encoded or "") or bytes(_CHUNK_HASH_DTYPE.itemsize)
            for encoded in batch["fingerprint"].to_pylist()
        ]
        row_idx = np.repeat(
            np.arange(len(batch)),
            [len(buffer) // _CHUNK_HASH_DTYPE.itemsize for buffer in buffers],
        )
        return [
            batch["doc_id"].take(row_idx),
            np.frombuffer(b"".join(buffers), _CHUNK_HASH_DTYPE).astype(np.int64),
        ]

    projected = fingerprints.select(F.col("doc_id").cast("bigint"), "fingerprint")
    return map_chunks(projected, decode_batch, "doc_id bigint, mark bigint").withColumn(
        "place", F.monotonically_increasing_id()
    )


def _containment(marks: np.ndarray, other_marks: np.ndarray) -> float:
    if not (len(marks) and len(other_marks)):
        return float(len(marks) == len(other_marks))
    lengths = marks & MAX_CHUNK_BYTES
    is_shared = other_marks.take(other_marks.searchsorted(marks), mode="clip") == marks
    return int(lengths @ is_shared) / int(lengths.sum())
