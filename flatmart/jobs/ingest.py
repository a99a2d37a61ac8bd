"""Load delivered sales CSV files into a typed table, quarantining schema violations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flatmart.schemas import RAW_SALES
from flatmart.sources.deliveries import parse_lines, rejection_summary


def ingest_deliveries(lines: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Overwrite `output_path` with the parsed lines; return `sales`, `quarantine` and `reasons`.

    The first two are the `outcome=loaded` and `outcome=quarantined` partitions of one Parquet
    table, so each line is parsed once and valid and rejected records are committed together.
    """
    outcome = when(col("reason").isNull(), "loaded").otherwise("quarantined")
    parsed_df = parse_lines(lines, RAW_SALES).withColumn("outcome", outcome)
    parsed_df.write.option("partitionOverwriteMode", "static").parquet(
        output_path, mode="overwrite", partitionBy="outcome"
    )

    stored_df = lines.sparkSession.read.schema(parsed_df.schema).parquet(output_path)
    is_loaded = col("outcome") == "loaded"
    quarantine_df = stored_df.where(~is_loaded).select(
        "file_name", "line_no", "reason", "line_text"
    )
    return {
        "sales": stored_df.where(is_loaded).select(
            "file_name", "line_no", *RAW_SALES.names
        ),
        "quarantine": quarantine_df,
        "reasons": rejection_summary(quarantine_df),
    }
