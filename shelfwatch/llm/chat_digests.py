"""Conversation digests, computed from the formatted output alone to verify that no content was lost or injected."""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm import chat_template
from shelfwatch.llm.chat import extract_loss_texts
from shelfwatch.llm.tasks import map_partitions

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse default-template output of ``format_conversations`` and return one digest row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss mask. Partial SHA-256 digests cannot be merged, so the segments of a long
    conversation are streamed sequentially through one task. Single-segment conversations are not shuffled.
    """

    def digest_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        segments = chain.from_iterable(
            record_batch.to_pylist() for record_batch in record_batches
        )
        rows = (
            (conv_id, *_digest_segments(group))
            for conv_id, group in groupby(segments, itemgetter("conv_id"))
        )
        return (list(map(list, zip(*batch))) for batch in batched(rows, 1000))

    segments = formatted.withColumn("losses", extract_loss_texts(formatted)).drop(
        "turns"
    )
    multi_segment = (
        segments.filter("n_segments > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    single_segment = segments.filter("n_segments = 1")
    return map_partitions(single_segment, digest_partition, _DIGEST_SCHEMA).union(
        map_partitions(multi_segment, digest_partition, _DIGEST_SCHEMA)
    )


def _digest_segments(segments: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        for role, text in chat_template.parse(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in map(chat_template.unescape, segment["losses"]):
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(segment["text"])
        rewrites_history |= segment["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
