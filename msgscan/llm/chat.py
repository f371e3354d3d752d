"""Format conversations as training text with a loss mask, using only DataFrame operations."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_size,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from msgscan.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

_OFFSET_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    These markers and the `reserved` strings are escaped in roles and texts by inserting a backslash after their
    first character, and literal backslashes are doubled. Only the texts of `trained_roles` contribute to the loss.
    """

    turn_start: str = "<s>"
    text_start: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or the start of a control string"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turns: Column) -> Column:
        """Return the formatted text as ordered segments, each flagged with whether it contributes to the loss."""

        def make_segment(text: Column, loss: Column) -> Column:
            return struct(text.alias("text"), loss.alias("loss"))

        def build_turn_segments(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.text_start)
            )
            body = make_segment(
                self.escape(turn["text"]), turn["role"].isin(*self.trained_roles)
            )
            return array(
                make_segment(header, lit(False)),
                body,
                make_segment(lit(self.turn_end), lit(False)),
            )

        return flatten(transform(turns, build_turn_segments))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        raw_turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(
            transform(raw_turns, lambda turn: split(turn, re.escape(self.text_start))),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span, in order."""

        def extract_spans(data: Column) -> Column:
            parts = transform(
                loss_spans,
                lambda span: substring(data, span["start"] + 1, span["length"]),
            )
            return transform(parts, lambda part: self.unescape(part.cast("string")))

        return _evaluate_once(formatted.cast("binary"), extract_spans)


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records_df: DataFrame,
    id_col: str = "conv_id",
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format each record, returning `conv_id`, `fingerprint`, `layout`, the `formatted` text and its `loss_spans`.

    A span has a zero-based `start` and a `length`, both in UTF-8 bytes. Texts are never truncated, and an empty
    text has a span of length 0. Records with an unknown layout get null text and spans; see `normalize_turns` for
    the handling of nulls, duplicates and empty tables.
    """
    turns_df = normalize_turns(records_df, id_col, layouts)
    segments_df = turns_df.withColumn("segments", template.segments(col("turns")))
    sized_df = segments_df.withColumn(
        "sizes", transform("segments", lambda segment: octet_length(segment["text"]))
    )

    def to_loss_span(segment: Column, start: Column) -> Column:
        return when(
            segment["loss"],
            struct(start.alias("start"), octet_length(segment["text"]).alias("length")),
        )

    spans = array_compact(
        zip_with("segments", _start_offsets(col("sizes")), to_loss_span)
    )
    formatted = array_join(col("segments")["text"], "")
    return sized_df.select(
        "conv_id",
        "fingerprint",
        "layout",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
    )


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse `format_chats` output and compute counts and checksums of the turns and the loss-span text."""
    parsed_df = formatted_df.select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        array_join(
            template.masked_texts(col("formatted"), col("loss_spans")), ""
        ).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]


def _start_offsets(sizes: Column) -> Column:
    """Compute each segment's start offset. Appending copies the array, so prefix sums are computed block by block."""

    def prefix_sums(values: Column, initial: Column) -> Column:
        offsets = aggregate(
            values,
            array(initial),
            lambda acc, size: array_append(acc, element_at(acc, -1) + size),
        )
        return F.slice(offsets, 1, F.size(values))

    def blockwise_prefix_sums(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, size: acc + size)
        )
        return flatten(zip_with(blocks, prefix_sums(totals, lit(0)), prefix_sums))

    block_starts = sequence(lit(1), greatest(F.size(sizes), lit(1)), lit(_OFFSET_BLOCK))
    return _evaluate_once(
        transform(block_starts, lambda start: F.slice(sizes, start, _OFFSET_BLOCK)),
        blockwise_prefix_sums,
    )
