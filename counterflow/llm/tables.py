"""Readers for the corpus tables in a data directory, and the train/evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

N_FOLDS = 4
HELD_OUT_FOLD = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `quality` (1 = good, 0 = bad) for the labelled documents in the training split."""
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter(~held_out())
        .select("doc_id", "quality")
    )


def held_out() -> Column:
    """Return a predicate for the 25% of IDs that must be excluded from training. Null IDs are not held out."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)
