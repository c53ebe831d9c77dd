"""Pack documents into sequences of bounded length, splitting only those that exceed the capacity.

Packing is planned globally, but the driver collects only the histogram of piece lengths, which has at most
``capacity`` rows. The plan assigns a slot to the n-th piece of each length. Spark ranks the pieces within each length,
using salting to avoid skew from very common lengths, and joins them to the plan.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.packing_plan import Pattern, plan_sequences
from shelfwatch.llm.tasks import map_chunks
from shelfwatch.llm.tokenizer import TOKEN_ID, Vocabulary
from shelfwatch.llm.words import array_from_bytes, lengths_to_offsets, concat_ranges
from shelfwatch.sources.workspace import materialize

DEFAULT_CAPACITY = 2048
_MIN_SALTS = 256
_PIECES_PER_SALT = 50_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Tokenize and pack a table of ``doc_id`` and ``text``. See ``assemble_sequences`` for the output schema."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            split_into_pieces(documents, vocabulary, end_id, capacity), capacity
        )
    )


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result if it exceeds ``capacity``.

    Returns ``doc_id``, the zero-based ``piece``, its ``start`` within the document, ``length`` and the binary ``ids``.
    Every piece after a document's first has exactly ``capacity`` tokens. A null or empty text produces one piece with
    only the end id. Duplicate rows and rows with a null id are processed normally, and empty input gives empty output.
    Other input columns are ignored, regardless of name.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        token_ids, offsets = vocabulary.encode(batch["text"], end_id)
        num_extra_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
        doc_indices = np.repeat(np.arange(len(batch)), num_extra_pieces + 1)
        piece_indices = concat_ranges(
            np.zeros_like(num_extra_pieces), num_extra_pieces + 1
        )
        ends = remainders[doc_indices] + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        piece_tokens = array_from_bytes(
            token_ids, lengths_to_offsets(lengths) * TOKEN_ID.itemsize
        )
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            piece_tokens,
        ]

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return map_chunks(
        texts,
        split_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Pieces of equal length are ordered by a hash of ``doc_id``
    and ``piece``, so the result does not depend on partitioning. Empty input gives empty output.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        unassigned.selectExpr(
            "length", "xxhash64(doc_id, piece) AS lot", "struct(*) carried"
        ),
        "pieces",
    )
    histogram = dict(materialized.groupBy("length").count().head(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    num_salts = max(
        [_MIN_SALTS, *(count // _PIECES_PER_SALT for count in histogram.values())]
    )
    salted = materialized.withColumn("salt", F.pmod("lot", F.lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("lot")
    )
    ranked = salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("earlier") + rank_in_salt - 1
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with binary ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build one row per pattern part, with its range of piece ranks and the first piece's sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.parts:
            end_rank = next_rank[length] + per_sequence * pattern.sequences
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            per_sequence,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] = end_rank
            offset += length * per_sequence
        first_sequence += pattern.sequences
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
