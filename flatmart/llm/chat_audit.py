"""Digests of formatted conversations, for reconciliation against their source turns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from flatmart.functions.columns import column
from flatmart.llm.chat_format import ChatTemplate, parse_turns, extract_loss_text
from flatmart.llm.support.corpus import semi_join_keys, anti_join_keys
from flatmart.llm.support.tables import store


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id"
) -> DataFrame:
    """Return one row of digests per conversation, using only the `format_conversations` output.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` hashes the `loss_chars` characters covered by the loss mask. `formatted_chars` is
    the total length of the parts. Parts are parsed separately, but SHA-256 needs a conversation's
    text as a single string.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    def hash_texts(texts: Column) -> Column:
        return sha2(array_join(texts, ""), 256)

    formatted = col("formatted")
    parsed_part = struct(
        "part",
        transform(parse_turns(formatted, template), serialize_turn).alias("lines"),
        extract_loss_text(formatted, col("loss_spans"), template).alias("trained"),
    )
    parsed = parts.select(column(id_col), parsed_part, length(formatted)).toDF(
        "id", "read", "chars"
    )
    return _group_by_conversation(parsed).select(
        col("id").alias(id_col),
        size(flatten("parts.lines")).cast("bigint").alias("n_turns"),
        hash_texts(flatten("parts.lines")).alias("turns_sha256"),
        length(array_join("parts.trained", "")).cast("bigint").alias("loss_chars"),
        hash_texts(col("parts.trained")).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )


def _group_by_conversation(parsed: DataFrame) -> DataFrame:
    """Collect ordered `parts` and total `chars` per `id`, shuffling only multipart conversations."""
    key = xxhash64("id")
    multipart_keys = store(
        parsed.groupBy("id").count().where("count > 1").select(key.alias("key"))
    )
    multipart_df = (
        semi_join_keys(parsed, key, multipart_keys)
        .groupBy("id")
        .agg(
            sort_array(collect_list("read")).alias("parts"),
            F.sum("chars").alias("chars"),
        )
    )
    single_part_df = anti_join_keys(parsed, key, multipart_keys)
    return multipart_df.union(single_part_df.select("id", array("read"), "chars"))
