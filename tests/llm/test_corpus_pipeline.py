"""End-to-end corpus pipeline tests on sample documents, with synthetic cases for each stage."""

import subprocess
import sys

import pyarrow as pa
import pytest

import corpus_pipeline
from flatmart.llm.defaults import KEY_SETTING
from flatmart.sources.tables import load_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    read_table_rows,
)

CARD_NUMBER = "4111111111111111"


@pytest.fixture
def data_dir(spark, small_dir, tmp_path):
    """Return a factory that writes documents, labels and benchmark, and returns their directory."""

    def write_dataset(rows: list[tuple]) -> str:
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        for name in ("labels", "benchmark"):
            load_table(spark, small_dir, name).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_dataset


def make_clean_texts(data_dir: str) -> list[str]:
    """Return long, high-quality texts without digits, in reverse word order to avoid duplicates."""
    high_quality_ids = {
        doc_id
        for doc_id, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if label
    }
    texts = (
        text
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    )
    eligible_texts = (
        text for text in texts if len(text) > 2000 and not any(map(str.isdigit, text))
    )
    return [" ".join(reversed(text.split(" "))) for text in eligible_texts]


def test_applies_every_stage_and_keeps_clean_texts(
    spark, small_dir, data_dir, unigram_model
):
    clean, duplicated, contaminated, pii_prefix, *_ = make_clean_texts(small_dir)
    (benchmark_text,), *_ = read_table_rows(small_dir, "benchmark", "text")
    expected_kept = {1000: clean, 1001: duplicated, 1002: f"{pii_prefix} {CARD_NUMBER}"}
    expected_dropped = [
        clean.replace(" ", "$$$ "),
        duplicated,
        replace_random_words(duplicated, 1, 2),
        f"{contaminated} {benchmark_text}",
    ]
    rows = [
        *read_table_rows(small_dir, "documents", "doc_id", "text"),
        *expected_kept.items(),
        *enumerate(expected_dropped, 1003),
        *enumerate(EDGE_CASE_TEXTS, 500),
        (1000, clean),
        (None, None),
    ]

    result = corpus_pipeline.run(spark, data_dir(rows))

    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
    assert result.where("not lossless").isEmpty()
    assert result.count() > 0.65 * len(rows)
    synthetic_rows = result.where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [row.doc_id for row in synthetic_rows] == list(expected_kept)
    assert [row.text for row in synthetic_rows[:2]] == [clean, duplicated]
    text, pseudonym = synthetic_rows[2].text.rsplit(" ", 1)
    assert text == pii_prefix and pseudonym.isdigit() and pseudonym != CARD_NUMBER
    decoded = unigram_model.decode(pa.array([synthetic_rows[2].piece_ids]))
    assert decoded.to_pylist() == [synthetic_rows[2].text.encode()]


def test_pii_replacement_updates_n_chars(spark, small_dir):
    rows = [(1, "born 1 May 1990 or 2 May 1990", 29), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    replaced = corpus_pipeline.replace_personal_data(spark, docs, small_dir)
    changed_row, null_row = replaced.collect()
    assert replaced.dtypes == docs.dtypes
    assert (
        changed_row.n_chars == len(changed_row.text) != 29
        and tuple(null_row) == rows[1]
    )


def test_cli_fails_and_writes_nothing_without_secret_key(small_dir, tmp_path):
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        small_dir,
        f"{tmp_path}/prepared",
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 2 and KEY_SETTING in result.stderr
    assert not (tmp_path / "prepared").exists()


def test_empty_input_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([])).collect() == []
