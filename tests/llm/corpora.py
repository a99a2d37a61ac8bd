"""Synthetic test corpora and reference implementations of several operators."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "rows",
        "key",
        "shard",
        "bucket",
        "party",
        "count",
        "digest",
        "label",
    ),
    *(
        "class_id",
        "kept",
        "item_id",
        "n_tokens",
        "frequency",
        "statistics",
        "_salt",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "  two  blanks  ",
    "nul\0inside",
    "Grüße, señor! 你好，世界 🙂 ok ok",
    "it's they'll <|endoftext|> a<|endoftext|><|endoftext|> ▁marker",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=length)) for length in lengths
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame in up to three partitions, plus `CONFLICTING_COLUMNS`."""
    arrow_table = spark.createDataFrame(
        list(rows), "doc_id bigint, text string"
    ).toArrow()
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def word_shingles(words: list[str], width: int = 5) -> Counter:
    starts = range(max(len(words) - width + 1, bool(words)))
    return Counter(tuple(words[start : start + width]) for start in starts)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
