"""Format conversations with any chat template and derive the loss mask from the rendered output.

A template is a function from a list of turns to text, treated as a black box. It is applied to
successively longer prefixes of the conversation, and the text each turn appends is its span.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from barsmith.llm import chatml
from barsmith.llm.chatml import Turn
from barsmith.llm.frames import MAX_DOC_ID, batched, map_rows
from barsmith.llm.spans import SPANS_TYPE

TURNS_PER_SAMPLE = 256
# Probe strings that differ at both ends and that a template is unlikely to escape or trim.
PROBES = ("x", "y")

Template = Callable[[Sequence[Turn]], str]
Span = tuple[int, int]

_SAMPLES_SCHEMA = (
    "conv_id bigint, block bigint, part int, "
    f"text string, turn_spans {SPANS_TYPE}, loss_spans {SPANS_TYPE}, rewrites_history boolean"
)


class Rendering(NamedTuple):
    """Formatted text with code point spans for each turn and for each text in the loss mask."""

    text: str
    turn_spans: list[Span]
    loss_spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chatml.render,
    loss_role: str = "assistant",
    turns_per_sample: int = TURNS_PER_SAMPLE,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training samples.

    Returns ``conv_id``, ``block``, ``part`` and the fields of ``Rendering``. Each ``block`` of
    ``turns_per_sample`` turn numbers becomes one sample, so long conversations are distributed
    across tasks without truncation. If duplicate turn numbers overflow a block, it is split into
    multiple samples, numbered by ``part``.

    Null roles and texts are treated as empty, and texts are never truncated. Rows are ordered by
    turn (nulls last), role and text; duplicates are preserved. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """

    def build_samples(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, block in groupby(rows, itemgetter("conv_id", "block")):
            block_turns = (Turn(row["role"], row["text"]) for row in block)
            for part, sample in enumerate(batched(block_turns, turns_per_sample)):
                yield (*key, part, *render_incrementally(sample, template, loss_role))

    sorted_df = (
        turns.select(
            col("conv_id").cast("long"),
            block_of_turn(turns_per_sample).alias("block"),
            "turn",
            *[coalesce(name, lit("")).alias(name) for name in Turn._fields],
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", *Turn._fields)
    )
    return map_rows(sorted_df, build_samples, _SAMPLES_SCHEMA)


def block_of_turn(turns_per_sample: int = TURNS_PER_SAMPLE) -> Column:
    """Return the block number for each row's ``turn``. Null turns form the last block."""
    block = call_function("div", col("turn").cast("long"), lit(turns_per_sample))
    return coalesce(block, lit(MAX_DOC_ID))


def render_incrementally(
    turns: Sequence[Turn], template: Template, loss_role: str
) -> Rendering:
    """Render successively longer prefixes and derive each turn's span from the appended text.

    If an output does not start with the previous one, the template rewrites history and earlier
    spans are invalid. All spans are then recomputed from the final output, and each turn's span
    covers only its text.
    """
    output, turn_spans, text_spans = "", [], []
    for turn_index in range(len(turns)):
        prefix = turns[: turn_index + 1]
        next_output = template(prefix)
        if not next_output.startswith(output):
            output = template(turns)
            spans = [
                _find_text_span(turns, i, template, output, 0)
                for i in range(len(turns))
            ]
            return Rendering(
                output, spans, _select_loss_spans(turns, spans, loss_role), True
            )
        turn_spans.append((len(output), len(next_output)))
        text_spans.append(
            _find_text_span(prefix, turn_index, template, next_output, len(output))
        )
        output = next_output
    return Rendering(
        output, turn_spans, _select_loss_spans(turns, text_spans, loss_role), False
    )


def _find_text_span(
    turns: Sequence[Turn], index: int, template: Template, output: str, offset: int
) -> Span:
    """Find the span of a turn's text by substituting each probe and comparing the outputs.

    The first ``offset`` characters are known to precede the text. Returns an empty span if the
    template omits the text.
    """
    output_a, output_b = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])[
            offset:
        ]
        for probe in PROBES
    )
    start = min(offset + _common_prefix_length(output_a, output_b), len(output))
    return start, max(
        start, len(output) - _common_prefix_length(output_a[::-1], output_b[::-1])
    )


def _select_loss_spans(
    turns: Sequence[Turn], spans: list[Span], loss_role: str
) -> list[Span]:
    return [
        span for turn, span in zip(turns, spans, strict=True) if turn.role == loss_role
    ]


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: left[:length] != right[:length]
    )
