import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatmart.llm import defaults, queries
from flatmart.llm.byte_bpe import ByteBpe
from flatmart.llm.packing import (
    as_matrix,
    pack_best_fit,
    pack_sequences,
    write_sequences,
)
from flatmart.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
)

END_OF_TEXT_ID = 50256
TEXT_FRAGMENTS = [
    *"asrelvtmd1٣!' \n\t \x1c\x85é🙂",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "|>",
]
LONG_TEXTS = [make_random_text(1, 120_000), "x" * 20_000, " " * 3000]


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="module")
def shared_bpe(tokenizer_dir):
    return defaults.load_byte_bpe(tokenizer_dir)


def unpack_segments(table: pa.Table) -> Counter:
    """Validate position IDs and padding, and count segments by (doc_id, offset, token IDs)."""
    segments = Counter()
    matrices = (
        as_matrix(table, name).tolist() for name in ("input_ids", "position_ids")
    )
    rows = zip(table.to_pylist(), *matrices)
    for row, ids, positions in rows:
        n_tokens = row["n_tokens"]
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == n_tokens
        assert set(ids[n_tokens:]) <= {END_OF_TEXT_ID} and set(
            positions[n_tokens:]
        ) <= {0}
        spans = zip(
            pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_offsets"], strict=True
        )
        for (start, end), doc_id, offset in spans:
            assert positions[start:end] == list(range(end - start))
            segments[doc_id, offset, tuple(ids[start:end])] += 1
    return segments


def expected_segments(rows, library_ids, length: int) -> Counter:
    tokenized_docs = (
        (doc_id, (*library_ids(text), END_OF_TEXT_ID)) for doc_id, text in rows
    )
    return Counter(
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in tokenized_docs
        for offset in range(0, len(ids), length)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=1)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(shared_bpe, library_ids, texts):
    encoded = shared_bpe.encode(pa.array(texts))
    assert [row.tolist() for row in encoded] == [*map(library_ids, texts)]


def test_rejects_unsupported_pre_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(f"{tokenizer_dir}/word_bpe_49k.json")


def test_token_counts_query_matches_reference_tokenizer(spark, messy_dir, library_ids):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 512,
        )
        for doc_id, text in read_table_rows(messy_dir, "documents", "doc_id", "text")
    ]
    assert sorted(
        map(tuple, queries.token_counts(spark, messy_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast", [0, 50, 1_000_000])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, no_broadcast, byte_bpe, library_ids, broadcast
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    expected = defaultdict(lambda: [0, 0])
    for doc_id, text in rows:
        expected[doc_id][0] += len((text or "").encode())
        expected[doc_id][1] += len(library_ids(text))
    counts_df = count_tokens(
        make_documents_df(spark, rows), byte_bpe, broadcast_pre_tokens=broadcast
    )
    assert {
        row.doc_id: [row.n_bytes, row.n_tokens] for row in counts_df.collect()
    } == expected


def test_best_fit_selects_tightest_bin():
    rng = random.Random(0)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    remaining_capacity = []
    for size, bin_index in zip(sizes, pack_best_fit(sizes, 100)):
        if candidates := [
            capacity for capacity in remaining_capacity if capacity >= size
        ]:
            assert remaining_capacity[bin_index] == min(candidates)
        else:
            assert bin_index == len(remaining_capacity)
            remaining_capacity.append(100)
        remaining_capacity[bin_index] -= size


def test_packed_sequences_query_is_lossless_with_little_padding(
    spark, messy_dir, library_ids
):
    table = queries.packed_sequences(spark, messy_dir).toArrow()
    rows = read_table_rows(messy_dir, "documents", "doc_id", "text")
    assert as_matrix(table).shape == (len(table), 2048)
    assert unpack_segments(table) == expected_segments(rows, library_ids, 2048)
    assert sum(table["n_tokens"].to_pylist()) > 0.99 * 2048 * len(table)


def test_edge_case_packing_is_lossless_and_independent_of_order_and_partitioning(
    spark, tmp_path, byte_bpe, library_ids
):
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS + boundary_texts),
        *[(50, "twice")] * 2,
        (None, "?"),
    ]
    sort_keys = [("shard", "ascending"), ("sequence", "ascending")]

    def pack(docs_df):
        return pack_sequences(docs_df, byte_bpe, length=64, shard_bytes=200_000)

    write_sequences(pack(make_documents_df(spark, rows)), str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed").sort_by(sort_keys)
    assert unpack_segments(table) == expected_segments(rows, library_ids, 64)
    repacked = (
        pack(make_documents_df(spark, rows[::-1]).repartition(5))
        .toArrow()
        .sort_by(sort_keys)
    )
    assert repacked.to_pylist() == table.to_pylist()


def test_position_ids_do_not_overflow_at_16_bits(spark, byte_bpe, library_ids):
    rows = [(1, " a" * 69_000)]
    table = pack_sequences(
        make_documents_df(spark, rows), byte_bpe, length=70_000
    ).toArrow()
    assert unpack_segments(table) == expected_segments(rows, library_ids, 70_000)


def test_empty_input_returns_no_counts_or_sequences(spark, byte_bpe):
    assert count_tokens(make_documents_df(spark, []), byte_bpe).collect() == []
    assert pack_sequences(make_documents_df(spark, []), byte_bpe).collect() == []
