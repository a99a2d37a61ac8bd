"""Count tokens without generating token ids: run BPE on distinct pre-tokens, then join and sum."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, octet_length

from flatmart.functions.columns import column
from flatmart.llm.byte_bpe import ByteBpe
from flatmart.llm.support.arrays import struct_lists
from flatmart.llm.support.batches import iter_row_slices, map_slices
from flatmart.llm.support.corpus import sanitize_text
from flatmart.operators.joins import join_lookup
from flatmart.runtime.scratch import materialize

# Maximum size in bytes of a pre-token eligible for broadcast.
_MAX_BROADCAST_BYTES = 32

_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_pre_tokens: int = 250_000,
) -> DataFrame:
    """Return each document's id, `n_bytes` and `n_tokens`, matching the tokenizer's own library.

    The `broadcast_pre_tokens` most frequent pre-tokens are joined map-side, so only the rest are
    shuffled. This setting limits the broadcast size and does not affect the counts.

    BOS and EOS tokens are not counted; a special token's string within a text counts as one token.
    Texts are not truncated, and null or empty texts have 0 tokens. Rows with the same id (including
    null) are summed without deduplication. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    frequent_df = _add_piece_counts(
        _most_frequent_pre_tokens(texts, tokenizer, broadcast_pre_tokens), tokenizer
    )
    counts_col = _count_known_tokens(
        col("text"), frequent_df.toArrow(), tokenizer
    ).alias("counted")
    partial_counts = materialize(
        texts.select("id", octet_length("text").alias("n_bytes"), counts_col).select(
            "id", "n_bytes", "counted.*"
        )
    )

    rare_df = partial_counts.select("id", inline("rare"))
    vocabulary = _add_piece_counts(rare_df.select("pre_token").distinct(), tokenizer)
    joined_df = join_lookup(rare_df, vocabulary, ["pre_token"])
    return (
        partial_counts.drop("rare")
        .union(joined_df.select("id", lit(0), col("frequency") * col("pieces")))
        .groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")))
        .withColumnRenamed("id", id_col)
    )


def _most_frequent_pre_tokens(
    texts: DataFrame, tokenizer: ByteBpe, limit: int
) -> DataFrame:
    """Return the most frequent pre-tokens, counting each only in the slices where it repeats."""

    def count_repeated_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], _SLICE_BYTES):
                indices, pre_tokens = tokenizer.split(batch["text"][row_slice])
                counts = np.bincount(indices.values)
                yield pa.record_batch({"pre_token": pre_tokens, "n": counts}).filter(
                    counts > 1
                )

    return (
        texts.select("text")
        .mapInArrow(count_repeated_pre_tokens, "pre_token string, n bigint")
        .where(octet_length("pre_token") <= _MAX_BROADCAST_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )


def _add_piece_counts(vocabulary: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.merge(pre_tokens).lengths)

    return vocabulary.withColumn(
        "pieces", map_slices(col("pre_token"), count_pieces, "bigint", 16 << 20)
    )


def _count_known_tokens(text: Column, lookup: pa.Table, tokenizer: ByteBpe) -> Column:
    """Return a struct of `n_tokens` for pre-tokens in `lookup` and `rare` frequencies for the rest."""
    known_pre_tokens = lookup["pre_token"].combine_chunks()
    pieces = lookup["pieces"].combine_chunks()

    def count_slice_tokens(texts: pa.Array) -> pa.StructArray:
        indices, pre_tokens = tokenizer.split(texts)
        unique_ids, frequencies = indices.tally()
        piece_counts = (
            pieces.take(pc.index_in(pre_tokens, known_pre_tokens))
            .fill_null(0)
            .to_numpy()[unique_ids.values]
        )
        rare_ids = unique_ids.where(piece_counts == 0)
        rare_fields = {
            "pre_token": pre_tokens.take(rare_ids.values),
            "frequency": frequencies[piece_counts == 0],
        }
        token_counts = unique_ids.holding(frequencies * piece_counts).reduce(np.add)
        rare_lists = struct_lists(rare_ids.offsets, **rare_fields)
        return pa.StructArray.from_arrays(
            [token_counts, rare_lists], ["n_tokens", "rare"]
        )

    return_type = "struct<n_tokens: bigint, rare: array<struct<pre_token: string, frequency: bigint>>>"
    return map_slices(text, count_slice_tokens, return_type, _SLICE_BYTES)
