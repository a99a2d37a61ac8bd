from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flatmart.llm import queries
from flatmart.llm.double_array import DoubleArrayTrie
from flatmart.llm.sentence_pieces import UnigramModel, decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
)

# Each of these serialized protobuf fields overrides one setting when appended to a model file.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACES_PROTO = b"\x1a\x02\x20\x01"

TEXT_LISTS_STRATEGY = st.lists(st.text("the inrs.\né▁梦𝔘") | st.text(), min_size=1)


@pytest.fixture(scope="module")
def model_bytes(tokenizer_dir) -> bytes:
    return Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def scores(library) -> dict[str, float]:
    return {
        library.id_to_piece(n): library.get_score(n) for n in range(259, len(library))
    }


def best_segmentation_score(text: str, scores: dict[str, float]) -> float:
    """Return the highest total piece score, excluding out-of-vocabulary characters."""
    escaped = f" {text}".replace("▁", "\0").replace(" ", "▁") if text else ""
    best = [(0, 0.0)]
    for end in range(1, len(escaped) + 1):
        piece_starts = (
            start
            for start in range(max(0, end - 16), end)
            if escaped[start:end] in scores
        )
        candidates = [
            (best[pos][0], best[pos][1] + scores[escaped[pos:end]])
            for pos in piece_starts
        ]
        best.append(max([*candidates, (best[-1][0] - 1, best[-1][1])]))
    return best[-1][1]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(min_size=1, max_size=3), unique=True, max_size=300))
def test_trie_search_matches_brute_force(keys):
    values = {key: index for index, key in enumerate(keys)}
    data = b"".join(keys)
    is_boundary = np.arange(len(data) + 1) == len(data)
    trie = DoubleArrayTrie(values)
    matches = trie.matches(
        np.frombuffer(data, np.uint8), np.arange(len(data)), is_boundary
    )
    spans = ((start, start + size) for start in range(len(data)) for size in (1, 2, 3))
    key_spans = (
        (pos, end) for pos, end in spans if end <= len(data) and data[pos:end] in values
    )
    assert sorted(zip(*matches)) == [
        (start, end, values[data[start:end]]) for start, end in key_spans
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(TEXT_LISTS_STRATEGY)
def test_encoding_maximizes_score_and_round_trips(
    unigram_model, library, scores, texts
):
    encoded = unigram_model.encode(pa.array(texts))
    assert unigram_model.decode(encoded).to_pylist() == [
        text.encode() for text in texts
    ]
    for text, ids in zip(texts, encoded.to_pylist()):
        assert sum(map(library.get_score, ids)) == best_segmentation_score(text, scores)
        assert library.decode(ids) == text


def test_unigram_encoding_matches_sentencepiece(tmp_path, model_bytes, small_dir):
    # Exclude whitespace: its -1e9 score rounds away other scores in SentencePiece's float32 sums.
    path = tmp_path / "unigram.model"
    path.write_bytes(model_bytes + UNIGRAM_MODEL_PROTO + NO_DUMMY_PREFIX_PROTO)
    texts = read_table_rows(small_dir, "documents", "text")
    words = sorted({word for (text,) in texts for word in text.split()})
    expected = SentencePieceProcessor(model_file=str(path)).encode(words)
    assert UnigramModel(str(path)).encode(pa.array(words)).to_pylist() == expected


def test_rejects_model_with_lossy_normalization(tmp_path, model_bytes):
    path = tmp_path / "lossy.model"
    path.write_bytes(model_bytes + REMOVE_EXTRA_WHITESPACES_PROTO)
    with pytest.raises(ValueError, match="normalises"):
        UnigramModel(str(path))


def test_sentencepiece_decodes_query_output_to_original_text(spark, messy_dir, library):
    rows = queries.sentence_piece_ids(spark, messy_dir).collect()
    source_rows = read_table_rows(messy_dir, "documents", "doc_id", "text")
    texts = {doc_id: text or "" for doc_id, text in source_rows}
    assert {row.doc_id: library.decode(row.piece_ids) for row in rows} == texts
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)


def test_edge_case_rows_round_trip(spark, unigram_model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 250_000),
        "a" * 20_000,
        "梦" * 50_000,
        " " * 500,
    ]
    rows = [*enumerate(texts), (50, "twice"), (50, "twice"), (None, "no id")]
    docs_df = make_documents_df(spark, rows).withColumnsRenamed(
        {"key": "piece_ids", "label": "decoded"}
    )
    result_df = decode_pieces(encode_pieces(docs_df, unigram_model), unigram_model)
    assert result_df.columns == docs_df.columns
    assert [
        (row.doc_id, row.decoded) for row in result_df.drop("piece_ids").collect()
    ] == [(doc_id, text or "") for doc_id, text in rows]


def test_decodes_null_control_and_invalid_ids(spark, unigram_model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, -1],
        [word_id, None],
        [word_id, 99_999],
        [word_id, invalid_byte_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "piece_ids array<int>")
    decoded = [row.decoded for row in decode_pieces(ids_df, unigram_model).collect()]
    assert decoded == ["", "", "word", *["word ⁇ "] * 3, "word�"]


def test_empty_input_returns_no_pieces(spark, unigram_model):
    assert encode_pieces(make_documents_df(spark, []), unigram_model).collect() == []
