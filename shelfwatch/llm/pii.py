"""Pseudonymize personally identifiable information (PII) with realistic surrogates.

Texts remain natural for training: a female name becomes another female name in the same script, and a card number
becomes another card number. Every mention of an entity gets the same surrogate, and different entities get different
ones. Surrogates are derived deterministically from the key, so each partition is rewritten without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.given_names import GIVEN_NAMES
from shelfwatch.llm.pii_detection import Entity, detect_entities, build_detectors
from shelfwatch.llm.surrogates import SurrogateGenerator
from shelfwatch.llm.tasks import map_partitions

_ENTITIES_SCHEMA = "entities array<struct<start: int, stop: int, kind: string>>"


def pseudonymize_pii(
    documents: DataFrame,
    key: bytes,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in each ``text`` and add ``entities``, with their kinds and code point spans in the new text.

    Detects given and family names, email addresses, phone, card, bank account and social security numbers,
    IP and MAC addresses and credentials. Anyone with ``key`` can reverse the replacement, so keep it secret.
    ``given_names`` lists the names to recognise, by script and gender.

    Null texts, empty texts and texts with no matches are returned unchanged. Texts are scanned in full regardless of
    length. Overlapping matches are resolved by earliest start, then longest match. Every input row produces one
    output row, so empty input gives empty output, and duplicate rows are rewritten identically. All other columns
    pass through unchanged, including nulls, but an existing ``entities`` column is overwritten.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    input_df = documents.drop("entities")
    text_index = input_df.columns.index("text")

    def pseudonymize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        detectors = build_detectors(
            [name for pool in given_names.values() for name in pool]
        )
        generator = SurrogateGenerator(key, given_names)
        for batch in batches:
            texts = batch.column(text_index)
            rewritten = [None] * len(batch)
            spans = [[]] * len(batch)
            for row, entities in detect_entities(texts, detectors).items():
                rewritten[row], spans[row] = _replace_entities(
                    texts[row].as_py(), entities, generator
                )
            columns = batch.columns
            columns[text_index] = pc.coalesce(pa.array(rewritten, texts.type), texts)
            yield [*columns, spans]

    # Use positional column names, since Spark would parse a dot in a name as nested field access.
    renamed_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    result_df = map_partitions(
        renamed_df,
        pseudonymize_partition,
        f"{renamed_df.schema.toNullable().toDDL()}, {_ENTITIES_SCHEMA}",
    )
    return result_df.toDF(*input_df.columns, "entities")


def count_entities(pseudonymized: DataFrame) -> DataFrame:
    """Count ``mentions`` and distinct ``spellings`` per ``kind`` in the output of ``pseudonymize_pii``."""
    mentions_expr = "transform(entities, found -> (found.kind, substr(text, found.start + 1, found.stop - found.start)))"
    return (
        pseudonymized.selectExpr(f"inline({mentions_expr}) AS (kind, surrogate)")
        .groupBy("kind")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("surrogate").alias("spellings"),
        )
    )


def _replace_entities(
    text: str, entities: list[Entity], generator: SurrogateGenerator
) -> tuple[str, list[tuple]]:
    genders = {
        text[start:stop]: gender for start, stop, _, gender in entities if gender
    }
    replacements = generator.assign(
        {(kind, text[start:stop]) for start, stop, kind, _ in entities}, genders
    )
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, _ in entities:
        surrogate = replacements[kind, text[start:stop]]
        parts += [text[cursor:start], surrogate]
        spans.append((start + shift, start + shift + len(surrogate), kind))
        cursor = stop
        shift = shift + len(surrogate) - (stop - start)
    return "".join(parts) + text[cursor:], spans
