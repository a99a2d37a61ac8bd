"""SentencePiece encoding with the unigram Viterbi algorithm (Kudo, 2018), and decoding.

Text is segmented into the pieces that maximise the sum of their scores (log probabilities). For a
unigram model, the result matches the `sentencepiece` library. BPE vocabularies also work and decode
the same way, but the library applies BPE merges by rank, so its segmentation often differs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from flatmart.functions.columns import column
from flatmart.llm.double_array import DoubleArrayTrie
from flatmart.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from flatmart.llm.support.batches import map_slices
from flatmart.llm.support.corpus import sanitize_text

# SentencePiece's whitespace marker, and the unknown piece's text and penalty below the lowest score.
_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_BLANK = ord(" ")

# Large slices benefit more from word deduplication; small lattices fit in the CPU cache.
_SLICE_BYTES = 2 << 20
_LATTICE_BYTES = 1 << 15


class UnigramModel:
    """A SentencePiece vocabulary, loaded on the driver and serialised with the tasks.

    Only lossless models are supported: byte fallback must be enabled and text normalisation
    disabled. Any other model raises `ValueError`.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        self._unknown = model.unk_id()
        self._adds_blank = model.normalize("a") != "a"
        probe = " Ａ  \tb "
        preserves_text = (
            model.normalize(probe).replace(_MARKER, " ")
            == " " * self._adds_blank + probe
        )
        if not preserves_text or self._unknown in self._byte_ids:
            raise ValueError(f"{path} normalises text or has no byte fallback")

        surfaces = [_surface(model, i) for i in ids]
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            surfaces[i]: i
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self._surfaces = Ragged.of_bytes(pa.array(surfaces))
        self._trie = DoubleArrayTrie(vocab)
        self._scores = np.array([model.get_score(i) for i in ids])
        self._scores[self._unknown] = self._scores.min() - _UNKNOWN_PENALTY
        self._within_words = not any(b" " in piece.lstrip(b" ") for piece in vocab)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, segmenting each distinct word only once."""
        data = Ragged.of_bytes(texts)
        if self._adds_blank:
            non_empty = data.lengths > 0
            prefixed = np.insert(data.values, data.starts[non_empty], _BLANK)
            data = Ragged(prefixed, lengths_to_offsets(data.lengths + non_empty))
        is_boundary = data.borders()
        if self._within_words:
            is_boundary[1:-1] |= (data.values[1:] == _BLANK) & (
                data.values[:-1] != _BLANK
            )
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(data.values, word_offsets).to_binary().dictionary_encode()
        distinct_words = Ragged.of_bytes(words.dictionary)
        chunks = [*slice_by_size(distinct_words.lengths, _LATTICE_BYTES)] or [slice(0)]
        segmented = Ragged.stacked(
            [self._segment(distinct_words.take(chunk)) for chunk in chunks]
        )
        ids = segmented.take(words.indices.to_numpy())
        return ids.merged(np.searchsorted(word_offsets, data.offsets)).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        ids = Ragged.of_lists(id_lists)
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        piece_ids = np.where(in_vocab, ids.values, self._unknown).astype(np.int64)
        data = self._surfaces.take(piece_ids).merged(ids.offsets)
        has_prefix = (data.lengths > 0) & self._adds_blank
        has_prefix[has_prefix] = data.values[data.starts[has_prefix]] == _BLANK
        stripped = np.delete(data.values, data.starts[has_prefix])
        return Ragged(
            stripped, lengths_to_offsets(data.lengths - has_prefix)
        ).to_binary()

    def _segment(self, words: Ragged) -> Ragged:
        data = words.values
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        starts, ends, piece_ids = self._trie.matches(data, char_starts, words.borders())
        # Add an unknown-piece edge for each character with no single-character piece.
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        char_ends[starts[char_ends[starts] == ends]] = 0
        oov_starts = np.flatnonzero(char_ends)
        starts = np.append(oov_starts, starts)
        ends = np.append(char_ends[oov_starts], ends)
        piece_ids = np.append(np.full(len(oov_starts), self._unknown), piece_ids)

        path = _best_path(len(data), starts, ends, self._scores[piece_ids])
        output_ids = np.full(len(data), -1, np.int32)
        output_ids[starts[path]] = piece_ids[path]
        oov_edges = path[piece_ids[path] == self._unknown]
        fallback_positions = concat_ranges(
            starts[oov_edges], ends[oov_edges] - starts[oov_edges]
        )
        output_ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        return words.holding(output_ids).where(output_ids >= 0)


def encode_pieces(
    docs: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    output_col: str = "piece_ids",
) -> DataFrame:
    """Add a column of piece ids for each full text, without BOS or EOS tokens. Requires no shuffle.

    Out-of-vocabulary characters use byte fallback, as does a literal whitespace marker (U+2581) so
    that it round-trips. Score ties go to the longer final piece. Null or empty text yields an empty
    array. All rows are preserved, including duplicates; an existing `output_col` is overwritten.
    """
    ids = map_slices(sanitize_text(text_col), model.encode, "array<int>", _SLICE_BYTES)
    return docs.withColumn(output_col, ids)


def decode_pieces(
    df: DataFrame,
    model: UnigramModel,
    ids_col: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from piece ids. This is the inverse of `encode_pieces`.

    A null or empty array decodes to an empty string. Control pieces are skipped, null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    All rows are preserved; an existing `output_col` is overwritten.
    """
    decoded_bytes = map_slices(column(ids_col), model.decode, "binary")
    return df.withColumn(output_col, make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_verify(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add `piece_ids` (as in `encode_pieces`), `n_pieces` and a `lossless` round-trip flag.

    Encoding and decoding run in a single pass. Existing columns with these names are overwritten.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return_type = "struct<ids: array<int>, lossless: boolean>"
    result = map_slices(sanitize_text(text_col), round_trip, return_type, _SLICE_BYTES)
    ids, lossless = result["ids"], result["lossless"]
    return docs.withColumns(
        {"piece_ids": ids, "n_pieces": F.size(ids), "lossless": lossless}
    )


def _surface(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(piece_id):
        return _UNKNOWN_SURFACE.encode()
    return b"" if model.is_control(piece_id) else piece.replace(_MARKER, " ").encode()


def _best_path(
    size: int, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edge indices of the Viterbi path through a lattice over positions 0 to `size`.

    Positions that no edge spans split the lattice into independent segments, which are solved
    together in vectorised steps. Ties between incoming edges go to the highest edge index.
    """
    positions = np.arange(size + 1)
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    depth = ends - np.maximum.accumulate(positions * is_boundary)[starts]

    # Every segment uses the score at position 0 as its initial score.
    best_scores = np.full(size + 1, -np.inf)
    best_scores[0] = 0
    sources = np.where(is_boundary[starts], 0, starts)
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    for run_start, run_end in pairwise(run_offsets(depth[order]).tolist()):
        edges = order[run_start:run_end]
        np.maximum.at(
            best_scores, ends[edges], best_scores[sources[edges]] + scores[edges]
        )

    best_edges = np.flatnonzero(best_scores[sources] + scores == best_scores[ends])
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    on_path = np.zeros(len(starts), bool)
    frontier = np.flatnonzero(is_boundary)
    while len(frontier := frontier[frontier > 0]):
        on_path[backpointers[frontier]] = True
        frontier = sources[backpointers[frontier]]
    return np.flatnonzero(on_path)
