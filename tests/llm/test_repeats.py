import random
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatmart.llm import queries, repeats
from flatmart.llm.anchors import find_anchored_spans
from flatmart.llm.repeats import remove_repeats, find_repeat_groups
from flatmart.llm.suffix_array import maximal_repeats
from flatmart.llm.support.arrays import Ragged, concat_ranges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    read_table_rows,
)


def sliding_windows(data: bytes, width: int) -> list[bytes]:
    return [data[start : start + width] for start in range(len(data) - width + 1)]


def brute_force_remove_repeats(rows: list[tuple], width: int = 50) -> list[tuple]:
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_seen, results = {}, []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(sliding_windows(data, width)):
            if first_seen.setdefault(window, doc_id) < doc_id:
                removed_mask[start : start + width] = True
        runs = groupby(range(len(data)), removed_mask.tolist().__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        cleaned = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                cleaned,
            )
        )
    return sorted(results)


def collect_cleaned_rows(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab\0", min_size=2, max_size=9), st.booleans(), max_size=5)
)
def test_interval_scan_finds_all_maximal_repeats_and_occurrences(duplicate_flags):
    strings = Ragged.of_bytes(pa.array(list(duplicate_flags), pa.string()))
    contexts = defaultdict(list)
    for (text, is_duplicated), offset in zip(
        duplicate_flags.items(), strings.starts.tolist()
    ):
        for start in range(len(text)):
            for end in [*range(start + 2, len(text) + 1)] * (1 + is_duplicated):
                neighbors = (
                    text[start - 1 : start] or object(),
                    text[end : end + 1] or object(),
                )
                contexts[text[start:end]].append((offset + start, *neighbors))
    expected = [
        (len(repeat), sorted(set(positions)))
        for repeat, (positions, left_chars, right_chars) in (
            (r, zip(*c)) for r, c in contexts.items()
        )
        if len(set(left_chars)) > 1 and len(set(right_chars)) > 1
    ]
    is_duplicated = np.array(list(duplicate_flags.values()), bool)
    lengths, positions = maximal_repeats(strings, strings.lengths - 1, is_duplicated, 2)
    assert sorted(zip(lengths.tolist(), map(sorted, positions))) == sorted(expected)


def test_anchored_spans_cover_each_window_once_and_equal_windows_share_a_key():
    texts = [
        make_random_text(1, 9000),
        "short",
        make_random_text(1, 9000)[777:],
        "a" * 200,
        "ab" * 100,
    ]
    data = Ragged.of_bytes(pa.array(texts))
    starts, counts, keys = find_anchored_spans(data, 50)
    windows = [
        data.values[start : start + 50].tobytes()
        for start in concat_ranges(starts, counts)
    ]
    assert windows == [
        window for text in texts for window in sliding_windows(text.encode(), 50)
    ]
    assert len(set(zip(windows, np.repeat(keys, counts).tolist()))) == len(set(windows))


def test_repeated_passages_query_matches_brute_force(spark, messy_dir):
    rows = read_table_rows(messy_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in brute_force_remove_repeats(rows)
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, messy_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("crowded", [3, repeats.CROWDED])
def test_sharded_removal_matches_brute_force_on_edge_cases(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    passage = make_random_text(1, 60)
    boundary_text = make_random_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(10 + n, n)} {passage} {make_random_text(50 + n, 20)}"
            for n in range(20)
        ),
        *(replace_random_words(passage, seed, 3) for seed in range(10)),
        *(
            f"1{boundary_text[:49]}1",
            f"2{boundary_text[:49]}2",
            f"3{boundary_text[60:110]}3",
            f"4{boundary_text[60:110]}4",
        ),
        *(boundary_text[120:145], boundary_text[145:170], boundary_text[120:170]),
        *(
            "a" * 49,
            "a" * 3000,
            "a" * 50,
            "ab" * 500,
            "ba" * 26,
            "é" * 40 + "ü",
            "é" * 40 + "ö",
        ),
        f"{make_random_text(3, 40)} {make_random_text(3, 40)}",
        f"{make_random_text(4, 60_000)} {passage}",
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (90, make_random_text(5, 30)),
        (90, make_random_text(5, 30)),
        (None, make_random_text(5, 30)),
    ]
    assert collect_cleaned_rows(
        remove_repeats(make_documents_df(spark, rows), shard_bytes=40_000)
    ) == brute_force_remove_repeats(rows)


def test_groups_list_all_occurrences_and_cover_every_repeated_window(spark):
    passage = make_random_text(1, 25)
    texts = [
        f"{make_random_text(10 + n, n)} {replace_random_words(passage, n, n % 3)}"
        for n in range(12)
    ] + [passage * 2]
    groups_df = find_repeat_groups(
        make_documents_df(spark, enumerate(texts)), min_length=20, shard_bytes=500
    )
    groups = defaultdict(list)
    for row in groups_df.collect():
        group_key = (row.first_id, row.first_start, row.length, row.n_occurrences)
        groups[group_key].append((row.doc_id, row.start))

    covered = set()
    for (*first, length, count), positions in groups.items():
        assert len(set(positions)) == len(positions) == count > 1 and min(
            positions
        ) == tuple(first)
        assert (
            len({texts[doc_id][start : start + length] for doc_id, start in positions})
            == 1
        )
        for offset in range(length - 19):
            covered.add(
                frozenset((doc_id, start + offset) for doc_id, start in positions)
            )
    window_positions = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start, window in enumerate(sliding_windows(text.encode(), 20)):
            window_positions[window].add((doc_id, start))
    assert {
        frozenset(positions)
        for positions in window_positions.values()
        if len(positions) > 1
    } <= covered
    assert max(length for _, _, length, _ in groups) > 25


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, make_random_text(1, 40)), (2, make_random_text(2, 40))]],
)
def test_tables_without_repeats(spark, rows):
    assert collect_cleaned_rows(
        remove_repeats(make_documents_df(spark, rows))
    ) == brute_force_remove_repeats(rows)
    assert find_repeat_groups(make_documents_df(spark, rows)).collect() == []
