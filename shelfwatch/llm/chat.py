"""Template-agnostic conversation formatting and loss mask computation.

A template is treated as a black-box function from messages to text. Each successive prefix of the conversation is
rendered, and the text appended to the previous output is the new turn's span. Rendering the turn with two different
placeholders then separates message text from markup within the span. If an output does not start with the previous
one, the template rewrites history, for example by dropping earlier reasoning. This is flagged in the result, and
the message texts are located in the final output using only the placeholders.

In an arbitrary template any turn may depend on any other, so the whole conversation is rendered in one task, in
time quadratic in the number of turns. A ``LocalTemplate`` declares a bounded lookback, so long conversations are
rendered in segments across tasks in linear time. Concatenating the segments gives the same text as a full render.
"""

import os
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import chat_template
from shelfwatch.llm.tasks import arrow_schema, ship_package
from shelfwatch.operators.slices import Slices, overall_sum, position

Message = tuple[str, str]
Template = Callable[[Sequence[Message]], str]

_FORMATTED_SCHEMA = (
    "text string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, stop: int, text_start: int, text_stop: int, in_loss: boolean>>"
)


class TurnSpan(NamedTuple):
    """Offsets of a turn and of its message text in the rendered output, in code points."""

    start: int
    stop: int
    text_start: int
    text_stop: int


@dataclass(frozen=True)
class LocalTemplate:
    """An append-only template whose output for a turn depends on at most ``context_turns`` preceding turns."""

    render: Template
    context_turns: int = 2
    segment_turns: int = 32

    def __post_init__(self):
        if not 1 <= self.context_turns <= self.segment_turns:
            raise ValueError("The context must have from one turn to a whole segment.")

    def __call__(self, messages: Sequence[Message]) -> str:
        return self.render(messages)


DEFAULT_TEMPLATE = LocalTemplate(chat_template.render)


def format_conversations(
    turns: DataFrame,
    template: Template = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and zero-based ``segment``, with ``n_segments``, the rendered ``text``, a
    ``rewrites_history`` flag, and the ``turns`` with their spans. The loss mask covers the text span of each turn
    flagged ``in_loss``. Only a ``LocalTemplate`` produces multiple segments, and the job fails if a segment shows
    that the template violates its append-only, bounded-lookback contract.

    Null texts and roles are treated as empty, and text is never truncated. Rows are ordered by ``turn``, nulls last,
    with ties broken by role and text. Duplicate rows are kept as separate turns, rows with a null id form one
    conversation, and empty input returns no rows. Other input columns are ignored regardless of name.
    """
    ship_package(turns.sparkSession)

    def format_segment(rows: list[dict]) -> dict:
        messages = [(row["role"], row["text"]) for row in rows]
        n_context = sum(row["is_context"] for row in rows)
        text, spans, rewrites_history = locate_turns(template, messages)
        offset = spans[n_context].start if n_context else 0
        if n_context and (
            rewrites_history
            or not template(messages[:n_context] + messages).endswith(text[offset:])
        ):
            raise ValueError(
                "The template looks further back than it promises. Pass it as a plain function."
            )
        output_turns = [
            (role, *(pos - offset for pos in span), role in loss_roles)
            for (role, _), span in zip(messages[n_context:], spans[n_context:])
        ]
        return {
            "text": text[offset:],
            "rewrites_history": rewrites_history,
            "turns": output_turns,
        }

    result_type = pa.struct(arrow_schema(_FORMATTED_SCHEMA))

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def format_segments(segments: pa.Array) -> pa.Array:
        return pa.array(
            [format_segment(rows.as_py()) for rows in segments], result_type
        )

    segments = _split_into_segments(turns, template).withColumn(
        "formatted", format_segments("rows")
    )
    return segments.select("conv_id", "segment", "n_segments", "formatted.*")


def extract_loss_texts(formatted: DataFrame) -> Column:
    """Extract the substrings covered by the loss mask from each row of ``format_conversations`` output."""
    text = formatted["text"]
    loss_turns = F.filter(formatted["turns"], lambda turn: turn.in_loss)
    return F.transform(
        loss_turns,
        lambda turn: F.substr(
            text, turn.text_start + 1, turn.text_stop - turn.text_start
        ),
    )


def locate_turns(
    template: Template, messages: list[Message]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered text, each message's span, and whether the template rewrote earlier output."""
    previous, spans = "", []
    for index in range(len(messages)):
        prefix = messages[: index + 1]
        if not (current := template(prefix)).startswith(previous):
            return *_locate_in_final_output(template, messages), True
        spans.append(
            TurnSpan(
                len(previous),
                len(current),
                *_locate_text(template, prefix, index, current, len(previous)),
            )
        )
        previous = current
    return previous, spans, False


def _locate_in_final_output(
    template: Template, messages: list[Message]
) -> tuple[str, list[TurnSpan]]:
    output, spans, start = template(messages), [], 0
    for index in range(len(messages)):
        text_start, text_stop = _locate_text(template, messages, index, output, start)
        stop = len(output) if index == len(messages) - 1 else text_stop
        spans.append(TurnSpan(start, stop, text_start, text_stop))
        start = stop
    return output, spans


def _locate_text(
    template: Template, messages: list[Message], index: int, output: str, min_start: int
) -> tuple[int, int]:
    """Return the span of ``output`` that depends on a message's text. It is empty if the template omits the text."""
    output_a, output_b = (
        template(
            [*messages[:index], (messages[index][0], text), *messages[index + 1 :]]
        )
        for text in "ab"
    )
    if output_a == output_b:
        return min_start, min_start
    prefix_length = len(
        os.path.commonprefix(
            [output_a[min_start:], output_b[min_start:], output[min_start:]]
        )
    )
    start = min_start + prefix_length
    suffix_length = len(
        os.path.commonprefix(
            [text[start:][::-1] for text in (output_a, output_b, output)]
        )
    )
    return start, len(output) - suffix_length


def _split_into_segments(turns: DataFrame, template: Template) -> DataFrame:
    """Group turns into segments of ordered ``rows``, each starting with context turns from the previous segment."""
    # Encode nulls as flags, because Slices requires non-null partition and ordering columns.
    key_cols = ["has_id", "id"]
    order_cols = ["is_unnumbered", "turn"]
    normalized = turns.select(
        F.isnotnull("conv_id").alias("has_id"),
        F.coalesce("conv_id", F.lit(0).cast(turns.schema["conv_id"].dataType)).alias(
            "id"
        ),
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    slices = Slices.of(normalized, key_cols, order_cols).then_by("role", "text")
    numbered = slices.scan(normalized, number=position(), total=overall_sum(F.lit(1)))

    primary_segment = overlap_segment = last_segment = F.lit(0).cast("bigint")
    if isinstance(template, LocalTemplate):
        turn_numbers = (
            F.col("number"),
            F.least(F.col("number") + template.context_turns, "total"),
            F.col("total"),
        )
        primary_segment, overlap_segment, last_segment = (
            F.floor((n - 1) / template.segment_turns) for n in turn_numbers
        )
    row = F.struct(
        "number",
        "role",
        "text",
        (F.col("segment") != primary_segment).alias("is_context"),
    )
    return (
        numbered.withColumn(
            "segment", F.explode(F.sequence(primary_segment, overlap_segment))
        )
        .groupBy(*key_cols, "segment", (last_segment + 1).alias("n_segments"))
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .withColumn("conv_id", F.when(F.col("has_id"), F.col("id")))
    )
