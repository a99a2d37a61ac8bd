"""Byte-level BPE with separate pre-tokenize and merge steps, so each pre-token is merged once."""

import json
import os
import re
from collections.abc import Container
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from flatmart.llm.support.arrays import Ragged, lengths_to_offsets
from flatmart.llm.support.words import code_points, map_characters

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in a vocabulary; the rest are remapped starting at U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

# Longer pre-tokens fall back to `tokenizers`, whose merging is slower but never quadratic.
_SHORT_BYTES = 128


class ByteBpe:
    """A tokenizer loaded from a `tokenizers` JSON file on the driver and serialized with tasks.

    Like the GPT-2 tokenizer, it must have no normalizer, use the standard pre-tokenization regex,
    and assign token ids in merge order. Any other configuration raises `ValueError`.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        _require_byte_level(config, path)
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        max_id = max(*config["model"]["vocab"].values(), *self.added_tokens.values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._loaded: Tokenizer | None = None

        ranks = _ids_by_bytes(config["model"]["vocab"], skipping=self.added_tokens)
        self._merger = Encoding(
            "bpe", pat_str="[^\0]+", mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max_id + 1, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def split(self, texts: pa.Array) -> tuple[Ragged, pa.StringArray]:
        """Pre-tokenize the texts, returning per-text indices and the distinct pre-tokens."""
        data = Ragged.of_bytes(texts).values
        codepoints = code_points(texts)
        starts = codepoints.places(self._starts(codepoints))
        byte_starts = np.flatnonzero((data & 0xC0) != 0x80)[starts.values]
        encoded = (
            Ragged(data, np.append(byte_starts, len(data)))
            .to_binary()
            .dictionary_encode()
        )
        return starts.holding(encoded.indices.to_numpy()), encoded.dictionary.cast(
            pa.string()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding BOS or EOS tokens."""
        indices, pre_tokens = self.split(texts)
        return self.merge(pre_tokens).take(indices.values).merged(indices.offsets)

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        """Return the token ids of each pre-token.

        The fast path merges NUL-delimited pre-tokens in a single `tiktoken` call. Added tokens,
        long pre-tokens and those containing NUL fall back to `tokenizers`.
        """
        data = Ragged.of_bytes(pre_tokens)
        is_added = pc.is_in(pre_tokens, pa.array(self.added_tokens, pa.string()))
        is_fast_path = (data.reduce(np.minimum) > 0) & (data.lengths <= _SHORT_BYTES)
        is_fast_path &= ~is_added.to_numpy(zero_copy_only=False)

        joined = np.insert(
            data.take(is_fast_path).values, data.lengths[is_fast_path].cumsum(), 0
        )
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), disallowed_special=()
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._sizes[ids]),
            lengths_to_offsets(data.lengths[is_fast_path]),
        )

        fallback_pre_tokens = pre_tokens.filter(~is_fast_path).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            fallback_pre_tokens, add_special_tokens=False
        )
        fallback_ids = Ragged.of_lists(
            pa.array([enc.ids for enc in encodings], pa.list_(pa.uint32()))
        )
        inverse_order = np.argsort(
            np.argsort(~is_fast_path, kind="stable"), kind="stable"
        )
        merged = Ragged.stacked([Ragged(ids, offsets), fallback_ids]).take(
            inverse_order
        )
        return merged.holding(merged.values.astype(self.id_type))

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # Disable tokenizer parallelism, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _kind(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode tables may be newer than ours."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for kind, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
            if len(pre_tokenize(example + character)) == 1:
                return kind
        return _SPACE

    def _starts(self, codepoints: Ragged) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        characters = codepoints.values
        boundaries = codepoints.borders()
        added_spans = self._added_token_spans(codepoints)
        boundaries[[offset for span in added_spans for offset in span]] = True

        # Split into runs of one character class. The last whitespace character before other text
        # is split off and, if it is a space, attached to the following pre-token.
        kinds = map_characters(characters, self._kind, np.uint8)
        is_last_space = (
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~boundaries[1:-1]
        )
        starts = boundaries.copy()
        starts[1:-1] |= (kinds[1:] != kinds[:-1]) & (characters[:-1] != ord(" "))
        starts[:-2] |= is_last_space

        apostrophes = np.flatnonzero((characters == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~boundaries[matches + step]]
                matches = matches[characters[matches + step] == ord(letter)]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True

        for start, end in added_spans:
            starts[start + 1 : end] = False
        return starts[:-1]

    def _added_token_spans(self, codepoints: Ragged) -> list[tuple[int, int]]:
        joined = codepoints.values.tobytes().decode("utf-32-le")
        present_tokens = sorted(
            (token for token in self.added_tokens if token in joined), key=len
        )
        if not present_tokens:
            return []
        pattern = re.compile("|".join(map(re.escape, reversed(present_tokens))))
        text_spans = zip(codepoints.starts.tolist(), codepoints.offsets[1:].tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(joined, *span)
        ]


def _ids_by_bytes(
    vocabulary: dict[str, int], skipping: Container[str]
) -> dict[bytes, int]:
    remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE)
    codepoint_to_byte = dict(enumerate(remapped_bytes, start=256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in skipping
    }


def _ids_match_merge_order(model: dict) -> bool:
    ids = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
    return ids == sorted(set(ids))


def _require_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"]["type"] != "BPE"
        or not _ids_match_merge_order(config["model"])
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
