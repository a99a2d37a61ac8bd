from math import exp
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, when

from flatmart.llm import defaults, queries
from flatmart.llm.quality_rules import (
    RuleEnsemble,
    RuleFitSettings,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
)
from flatmart.llm.text_statistics import STATISTICS, text_statistics
from flatmart.sources.tables import load_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
)

# The low-quality texts are synthetic test data.
GOOD_TEXTS = [make_random_text(seed, 30 + seed) for seed in range(60)]
JUNK_TEXTS = [text.upper().replace(" ", "!! ") for text in GOOD_TEXTS[:20]]
JUNK_TEXTS += ["buy " * count for count in range(30, 50)]
ROWS = list(enumerate(GOOD_TEXTS + JUNK_TEXTS))
LABELS = [(doc_id, int(text in GOOD_TEXTS)) for doc_id, text in ROWS]


def fit(spark, rows, labels, **settings) -> RuleEnsemble:
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int").withColumn(
        "text", lit(1)
    )
    return fit_rule_ensemble(
        make_documents_df(spark, rows), labels_df, RuleFitSettings(**settings)
    )


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    return fit(spark, ROWS, LABELS)


def test_statistics_for_short_null_and_empty_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "Go on, go on\ngo ÉTÉS 42 ##"), (2, None), (3, "")]
    )
    stats_df = docs_df.select(text_statistics(col("text")))
    text_stats, *empty_stats = (row[0].asDict() for row in stats_df.collect())
    assert empty_stats == [dict.fromkeys(STATISTICS, 0)] * 2
    assert text_stats == {
        "words": 8,
        "words_per_line": 4,
        "mean_word_length": 19 / 8,
        "longest_word": 4,
        "short_word_share": 7 / 8,
        "letterless_word_share": 2 / 8,
        "letter_share": 14 / 19,
        "upper_case_share": 5 / 14,
        "digit_share": 2 / 19,
        "punctuation_share": 1 / 19,
        "symbol_share": 2 / 19,
        "top_word_share": 3 / 8,
        "repeated_word_share": 2 / 8,
        "repeated_pair_share": 0,
        "repeated_phrase_share": 0,
    }


def test_predicts_held_out_labels_without_leakage(spark, messy_dir, tmp_path):
    rows = queries.quality_scores(spark, messy_dir).collect()
    labels = dict(read_table_rows(messy_dir, "labels", "doc_id", "quality"))
    assert len(rows) == len(read_table_rows(messy_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)

    flipped_label = when(defaults.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = load_table(spark, messy_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = (
        load_table(spark, messy_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        rows
    )


def test_compiled_rules_match_reference_scores_on_edge_cases(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + JUNK_TEXTS[::10]),
        (50, make_random_text(1, 150_000)),
        *[(None, "a b")] * 2,
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "measured", text_statistics(col("text"))
    )
    scored_df = score_quality(docs_df, model, output_col="label")
    assert scored_df.columns == docs_df.columns and scored_df.count() == len(rows)
    for row in scored_df.collect():
        matched_weights = (
            weight
            for rule, weight in model.weights.items()
            if all(
                (row.measured[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        assert row.label == pytest.approx(
            1 / (1 + exp(-model.intercept - sum(matched_weights)))
        )


def test_quality_filter_uses_full_text(spark, model):
    rows = [
        (1, make_random_text(900, 50)),
        (2, "spam " * 40),
        (3, f"{make_random_text(901, 3000)} {'SPAM!! ' * 90_000}"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert drop_low_quality(docs_df, model).collect() == docs_df.take(1)
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_model_is_sparse_readable_and_serializable(model):
    assert 0 < len(model.weights) < 30
    assert str(model).count(" if ") == len(model.weights)
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_fit_ignores_invalid_labels_and_duplicate_rows(spark, model):
    rows = [
        *ROWS[::-1],
        *ROWS[:9],
        (None, "no id"),
        *((n, "unsure") for n in (200, 201, 202)),
    ]
    labels = [
        *LABELS,
        *LABELS[:5],
        (None, 0),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        (999, 0),
    ]
    assert fit(spark, rows, labels) == model


@pytest.mark.parametrize(
    "labels, bound, share", [([], 9, 1 / 2), (LABELS[:60], 8, 9 / 10)]
)
def test_empty_or_single_class_sample_fits_constant_model(spark, labels, bound, share):
    constant_model = fit(spark, ROWS, labels, max_rows=bound)
    scored_df = score_quality(make_documents_df(spark, ROWS[-1:]), constant_model)
    assert not constant_model.weights and scored_df.first().score == pytest.approx(
        share
    )
