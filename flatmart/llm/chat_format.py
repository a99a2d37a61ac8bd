"""Convert conversations to and from training text with a loss mask, using only Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from flatmart.functions.columns import column
from flatmart.llm.support.corpus import semi_join_keys, anti_join_keys
from flatmart.llm.support.tables import store
from flatmart.operators.joins import join_null_safe
from flatmart.runtime.scratch import materialize

_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `begin`, the role, each text prefixed with the `text` marker, then `end`.

    Within roles and texts, these markers and the `reserved` strings of other templates are escaped
    with a backslash after their first character. A string that already has backslashes there gets
    one more, so escaping is reversible and leaves all other text unchanged.
    """

    begin: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {c[:1] for c in self.controls}
        markers = (self.begin, self.text, self.end)
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, no backslash, and after its first "
                "character none that begins a control string"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.text, self.end, *self.reserved)

    def escape(self, value: Column) -> Column:
        """Escape all control strings in `value`."""
        return regexp_replace(value, self._openers(r"\\*"), r"$1\\")

    def unescape(self, value: Column) -> Column:
        """Restore the control strings in `value`, reversing `escape`."""
        return regexp_replace(value, self._openers(r"\\+") + r"\\", "$1")

    def _openers(self, backslashes: str) -> str:
        """Build a regex that captures the first character of a control string."""
        patterns = (
            rf"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format each conversation into rows of its id, `part`, `formatted` text and `loss_spans`.

    Consecutive turns with the same role are merged into one message, each keeping its `text`
    marker. Loss spans cover the texts of the trained roles, as zero-based code point offsets with
    an exclusive `end`.

    An arbitrarily long conversation cannot fit in one string or task, so it is split into one row
    per `turns_per_part` turns, regardless of turn numbering. Each part starts a new message. Parts
    are numbered from 0, and concatenating them in order gives a valid formatted conversation.

    Turns are ordered by turn number (nulls last), then role and text. A null role or text becomes
    an empty string, null ids form one conversation, and duplicate rows are kept as separate turns.
    Texts are never truncated. Empty input gives empty output, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")

    def escape_column(name: str) -> Column:
        return template.escape(coalesce(column(name).cast("string"), lit("")))

    turn_number = column(turn_col)
    turn = struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        escape_column(role_col).alias("role"),
        escape_column(text_col).alias("text"),
    )
    sorted_turns = sort_array(collect_list("turn"))
    return (
        _assign_parts(
            turns.select(column(id_col).alias("id"), turn.alias("turn")), turns_per_part
        )
        .groupBy("id", "part")
        .agg(
            aggregate(sorted_turns, array().cast(_MESSAGES), _add_turn).alias(
                "messages"
            )
        )
        .select(
            col("id").alias(id_col),
            "part",
            _render(col("messages"), template).alias("formatted"),
            _loss_spans(col("messages"), template).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(replace(fields[0], lit(template.begin)))
        return transform(
            F.slice(fields, 2, size(fields)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = split(formatted, re.escape(template.end))
    fields = transform(
        messages, lambda message: split(message, re.escape(template.text))
    )
    return flatten(transform(fields, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part`, sorting only the conversations that need multiple parts."""
    key = xxhash64("id")
    first_part = lit(0).cast("bigint")
    turn_counts = turns.groupBy(key.alias("key")).count()
    multipart_keys = store(
        turn_counts.where(col("count") > turns_per_part).select("key")
    )
    if multipart_keys.isEmpty():
        return turns.withColumn("part", first_part)
    indexed_df = _add_turn_positions(semi_join_keys(turns, key, multipart_keys))
    multipart_df = indexed_df.select(
        "id", "turn", floor(col("place") / turns_per_part).alias("part")
    )
    return multipart_df.union(
        anti_join_keys(turns, key, multipart_keys).withColumn("part", first_part)
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add `place`, the zero-based position of each turn within its conversation.

    Turns are range-partitioned and numbered using cumulative per-partition offsets, so no single
    task has to process a whole conversation.
    """
    # Break ties by input partition id, or identical turns would all land in one range partition.
    sorted_df = turns.withColumn("origin", spark_partition_id()).orderBy(
        "id", "turn", "origin"
    )
    index_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.drop("origin").withColumns(index_cols))

    running_count = F.sum("turns").over(Window.partitionBy("id").orderBy("range"))
    offsets = store(
        indexed_df.groupBy("id", "range")
        .agg(count("*").alias("turns"), F.max("serial").alias("last"))
        .select("id", "range", (running_count - 1 - col("last")).alias("offset"))
    )
    position = (col("serial") + col("offset")).alias("place")
    return join_null_safe(indexed_df, offsets, ["id", "range"]).select(
        "id", "turn", position
    )


def _add_turn(messages: Column, turn: Column) -> Column:
    """Append the turn to the last message if their roles match; otherwise start a new message."""
    last = try_element_at(messages, lit(-1))

    def append_message(preceding: Column, texts: Column) -> Column:
        message = struct(turn["role"].alias("role"), texts.alias("texts"))
        return concat(preceding, array(message))

    text = array(turn["text"])
    merged = append_message(
        F.slice(messages, 1, size(messages) - 1), concat(last["texts"], text)
    )
    return when(last["role"] == turn["role"], merged).otherwise(
        append_message(messages, text)
    )


def _render(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        body = concat_ws(template.text, message["role"], message["texts"])
        return concat(lit(template.begin), body, lit(template.end))

    return array_join(transform(messages, render_message), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute the start and end offsets of the trained roles' texts in the `_render` output."""

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            start = acc["position"] + len(template.text)
            end = start + length(text)
            span = struct(start.alias("start"), end.alias("end"))
            updated_spans = concat(acc["spans"], array(span))
            is_trained_role = message["role"].isin(*template.trained_roles)
            return make_state(
                end, when(is_trained_role, updated_spans).otherwise(acc["spans"])
            )

        header_end = state["position"] + len(template.begin) + length(message["role"])
        return aggregate(
            message["texts"],
            make_state(header_end, state["spans"]),
            accumulate_text,
            lambda acc: make_state(acc["position"] + len(template.end), acc["spans"]),
        )

    initial_state = make_state(lit(0), array().cast(_SPANS))
    return aggregate(
        messages, initial_state, accumulate_message, lambda acc: acc["spans"]
    )
