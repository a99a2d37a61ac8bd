"""Format-preserving pseudonymization of personally identifiable information (PII).

Each valid value is replaced by its successor in a keyed permutation of all values of its format.
For a given key, the mapping is one-to-one and deterministic across documents and runs, with no
lookup table to store or shuffle.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from flatmart.functions.columns import column
from flatmart.llm.feistel import Permutation
from flatmart.llm.personal_formats import PII_TYPES
from flatmart.llm.support.batches import map_slices
from flatmart.llm.support.corpus import sanitize_text

MIN_KEY_BYTES = 16

# Every supported PII value has one of these characters within _PII_HINT_RADIUS of its start.
_PII_HINT_PATTERN = "[0-9@]"
_PII_HINT_RADIUS = 64


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_TYPES),
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """Replace PII in each text, optionally adding the number of replacements as `count_col`.

    Supported `kinds` are email addresses, IBANs, phone, card and US social security numbers, IPv4
    addresses and dates. A pseudonym is always valid and differs from the original. Matches that
    fail validation, such as a wrong check digit or 30 February, are left unchanged.

    Anyone with `key` can reverse this with `restore`. Null and empty texts are unchanged and get a
    count of 0. All rows are preserved, including duplicates. Other columns pass through, except
    that an existing `count_col` is overwritten.
    """
    return _rewrite(docs, _Rewriter(key, kinds, steps=1), text_col, count_col)


def restore(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = tuple(PII_TYPES),
    text_col: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize` using the same key. Zero padding in dates may not round-trip."""
    return _rewrite(docs, _Rewriter(key, kinds, steps=-1), text_col, None)


def _rewrite(
    docs: DataFrame, rewriter: "_Rewriter", text_col: str, count_col: str | None
) -> DataFrame:
    # Prefilter in the JVM so that texts without a PII hint are never sent to Python.
    candidate_text = when(
        column(text_col).rlike(_PII_HINT_PATTERN), sanitize_text(text_col)
    )
    result = map_slices(
        candidate_text, rewriter.rewrite_all, "struct<text: string, count: bigint>"
    )
    extra_cols = {count_col: result["count"]} if count_col else {}
    return docs.withColumns(
        {text_col: coalesce(result["text"], column(text_col))} | extra_cols
    )


class _Rewriter:
    def __init__(self, key: bytes, kinds: Sequence[str], steps: int) -> None:
        if len(key) < MIN_KEY_BYTES:
            raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
        if not kinds or not set(kinds) <= set(PII_TYPES):
            raise ValueError(f"kinds must be some of {', '.join(PII_TYPES)}")
        selected = [kind for name, kind in PII_TYPES.items() if name in kinds]
        self._key, self._steps = key, steps
        self._kinds = [
            (re.compile(kind.pattern, re.ASCII), kind.replace) for kind in selected
        ]
        self._any_kind = re.compile(
            "|".join(kind.pattern for kind in selected), re.ASCII
        )

    def rewrite_all(self, texts: pa.Array) -> pa.StructArray:
        """Return each rewritten text (null if unchanged) and its number of replacements."""
        results = [self._rewrite(text or "") for text in texts.to_pylist()]
        return pa.array(results, pa.struct({"text": pa.string(), "count": pa.int64()}))

    def _rewrite(self, text: str) -> tuple[str | None, int]:
        parts, last_end, pos = [], 0, 0
        for hint in re.finditer(_PII_HINT_PATTERN, text):
            pos = max(pos, hint.start() - _PII_HINT_RADIUS)
            while pos <= hint.start():
                if self._any_kind.match(text, pos) and (
                    replacement := self._value(text, pos)
                ):
                    pseudonym, end = replacement
                    parts += [text[last_end:pos], pseudonym]
                    last_end = pos = end
                else:
                    pos += 1
        return "".join([*parts, text[last_end:]]) if parts else None, len(parts) // 2

    def _value(self, text: str, pos: int) -> tuple[str, int] | None:
        """Return the pseudonym and end offset of the valid match starting at `pos`, or None."""
        for pattern, replace in self._kinds:
            if (match := pattern.match(text, pos)) and (
                pseudonym := replace(match[0], self._shift)
            ):
                return pseudonym, match.end()
        return None

    def _shift(self, tweak: str, domain_size: int, value: int) -> int:
        return Permutation(self._key, tweak, domain_size).shift(value, self._steps)
