"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the documents, labels and benchmark
tables. All stages but the last preserve the input columns. Null and empty texts pass every stage
and produce no tokens, duplicate rows are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from shoptrail.llm import (
    decontamination,
    near_duplicates,
    secret_scan,
    segmentation,
    toxicity,
)
from shoptrail.llm.queries import training_lexicon
from shoptrail.llm.tables import unused_column_name
from shoptrail.sources.tables import load, write_table
from shoptrail.sources.workspace import RunFolder, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels table."""
    return toxicity.drop_toxic(docs, training_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest doc_id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust n_chars by the change in text length."""
    original_length_col = unused_column_name(docs)
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_length_col, length("text"))
    )
    length_delta = coalesce(length("text") - col(original_length_col), lit(0))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece IDs and next-best segmentations, verified by decoding."""
    return segmentation.encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each output to the shared directory."""
    run_folder = RunFolder.fresh(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), run_folder.table(name))
    return docs
