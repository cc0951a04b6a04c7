"""Format conversations with any chat template and locate each turn in the output.

The template is treated as a black box that maps turns to text. It is applied to successively longer prefixes of a
conversation, and the text that each output appends to the previous one is the span of the new turn. If an output does
not start with the previous one, the template is flagged as rewriting history, for example by dropping old reasoning.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterflow.functions.numbers import integer_divide
from counterflow.llm import arrays
from counterflow.llm.columns import text_or_empty
from counterflow.operators.joins import lookup_join
from counterflow.operators.ordering import with_row_number
from counterflow.workspace import staged

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, formatted string, rewrites_history boolean, "
    "spans array<struct<role string, start bigint, end bigint, text_start bigint, text_end bigint, loss boolean>>"
)

# The probes differ in both their first and last character, so diffing their renderings gives the exact text position.
_PROBE_TEXTS = ("a", "b")
_SLICE_BYTES = 2**22


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML. Roles and texts are escaped so that they cannot inject turn delimiters."""
    return "".join(
        f"{TURN_START}{_escape_role(role)}\n{escape(text)}{TURN_END}"
        for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of `chatml` back into the original turns."""
    turns = (
        turn.removeprefix(TURN_START).partition("\n")
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def escape(text: str) -> str:
    """Double existing backslashes, then insert a backslash into every `<|` special-token prefix."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `formatted` text with one entry of `spans` per turn.

    Each span holds the code point offsets of the full turn and of its text, plus the `loss` mask flag for that text.
    By default a conversation is rendered in the memory of a single task, in time quadratic in its turn count. With
    `turns_per_part`, longer conversations are split into rows with a zero-based `part`, each rendered independently.
    The parts concatenate to the full rendering only if the template formats each turn independently, as `chatml` does.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversation_key = struct(col("conv_id").cast("bigint").alias("conv_id"))
    parts = (
        _assign_parts(
            turns.select(conversation_key.alias("conversation"), turn.alias("turn")),
            turns_per_part,
        )
        .groupBy("conversation.conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.sum(octet_length("turn.text")).alias("n_bytes"),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_total_length(
                arrays.lengths_to_bounds(batch["n_bytes"].to_numpy()), _SLICE_BYTES
            ):
                rows = batch[row_slice].to_pylist()
                for row in rows:
                    part_turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
                    row.update(render_with_spans(part_turns, template, loss_roles))
                yield pa.RecordBatch.from_pylist(rows, schema)

    return parts.mapInArrow(render_batches, FORMATTED_SCHEMA)


def render_with_spans(
    turns: list[Turn], template: Template, loss_roles: Sequence[str]
) -> dict:
    """Render one conversation and return its `formatted` text, `spans` and `rewrites_history` flag.

    If the template rewrites history, offsets from prefixes do not apply to the final output. Turn offsets are then
    null, and each text is located in the final output instead. A text that the template omits gets an empty span.
    """
    previous, offsets = "", []
    for n_turns in range(1, len(turns) + 1):
        formatted = template(turns[:n_turns])
        if not formatted.startswith(previous):
            break
        offsets.append(
            (
                len(previous),
                len(formatted),
                *_find_text_span(
                    turns[:n_turns], -1, template, formatted, len(previous)
                ),
            )
        )
        previous = formatted

    rewrites_history = len(offsets) < len(turns)
    formatted = template(turns) if rewrites_history else previous
    if rewrites_history:
        offsets = [
            (None, None, *_find_text_span(turns, i, template, formatted, 0))
            for i in range(len(turns))
        ]
    spans = [
        (role, *turn_offsets, role in loss_roles)
        for (role, _), turn_offsets in zip(turns, offsets, strict=True)
    ]
    return {
        "formatted": formatted,
        "rewrites_history": rewrites_history,
        "spans": spans,
    }


def _find_text_span(
    turns: list[Turn], turn_index: int, template: Template, formatted: str, start: int
) -> tuple[int, int]:
    """Locate a turn's text at or after `start` by substituting each probe text and diffing the renderings."""
    renderings = []
    for probe in _PROBE_TEXTS:
        probe_turns = turns.copy()
        probe_turns[turn_index] = (turns[turn_index][0], probe)
        renderings.append(
            np.frombuffer(template(probe_turns)[start:].encode("utf-32-le"), "<u4")
        )
    left, right = renderings
    text_start = min(start + _common_prefix_length(left, right), len(formatted))
    return text_start, max(
        text_start, len(formatted) - _common_prefix_length(left[::-1], right[::-1])
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _assign_parts(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Add a `part` column. Only long conversations get row numbers, from a sort that spreads each across tasks."""
    key = ["conversation"]
    first_part = lit(0).cast("bigint")
    if turns_per_part is None:
        return turns.withColumn("part", first_part)
    long_conversations = staged(
        turns.groupBy(*key).count().where(col("count") > turns_per_part).select(*key)
    )
    if long_conversations.isEmpty():
        return turns.withColumn("part", first_part)
    long_turns = lookup_join(turns, long_conversations, key, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    numbered = with_row_number(long_turns, "turn_no", ["turn", "origin"], by=key)
    split_turns = numbered.select(
        *turns.columns, integer_divide(col("turn_no") - 1, turns_per_part).alias("part")
    )
    return (
        lookup_join(turns, long_conversations, key, "left_anti")
        .withColumn("part", first_part)
        .unionByName(split_turns)
    )
