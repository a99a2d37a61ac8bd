"""Quality-filter, deduplicate, decontaminate, pseudonymise and tokenise raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

`spark.flatmart.pseudonym.secret` must be set unless `--trial` is passed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flatmart.llm import defaults
from flatmart.llm.decontamination import drop_contaminated
from flatmart.llm.near_duplicates import drop_near_duplicates
from flatmart.llm.pseudonyms import pseudonymize
from flatmart.llm.quality_rules import drop_low_quality
from flatmart.llm.sentence_pieces import encode_and_verify
from flatmart.runtime.scratch import scratch_path, scratch_scope
from flatmart.sources.tables import load_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules learned from the labelled documents."""
    return drop_low_quality(docs, defaults.fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` if the column exists."""
    pseudonymized_df = pseudonymize(docs, defaults.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids, a token count and a round-trip check for each document."""
    return encode_and_verify(docs, defaults.load_unigram_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Results are stored in the shared scratch directory. A stage's intermediate tables are deleted
    once its output is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path, "parquet")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    parser.add_argument(
        "--trial", action="store_true", help="allow pseudonyms by a public key"
    )
    args = parser.parse_args()
    with SparkSession.builder.config(
        "spark.ui.enabled", "false"
    ).getOrCreate() as spark:
        if not args.trial and spark.conf.get(defaults.KEY_SETTING, None) is None:
            parser.error(
                f"set {defaults.KEY_SETTING}, or pass --trial to use a public key"
            )
        run(spark, args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
