"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
return input rows with the schema unchanged. Empty input produces empty output, and null text is treated as empty.
Texts are never truncated, so each task needs memory for a small multiple of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from counterflow.llm import tables
from counterflow.llm.exact_dedup import drop_exact_duplicates
from counterflow.llm.mixing import plan_mix
from counterflow.llm.near_dedup import drop_near_duplicates
from counterflow.llm.packing import assemble_sequences, pack_pieces, split_sequences
from counterflow.llm.quality import filter_by_quality, train_quality_model
from counterflow.llm.queries import (
    MIX_SHARE,
    N_SHARDS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    training_pieces,
)
from counterflow.llm.sharding import shuffle_into_shards, write_shards
from counterflow.workspace import new_run_folder, staged

# Each group is packed in a single task. Document size is estimated as text bytes plus a fixed overhead.
BYTES_PER_PACKING_GROUP = 2**25
BYTES_PER_DOCUMENT = 512


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`.

    If there are no labels, all documents are kept. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, tables.read_training_labels(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights, treating null as its own source.

    Duplicate rows are counted separately and sampled the same number of times.
    """
    return plan_mix(docs, SOURCE_WEIGHTS, [MIX_SHARE]).apply(docs, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row, including duplicates, into chunks of token `ids` and pack them into sequences."""
    n_bytes = docs.agg(
        zeroifnull(F.sum(octet_length("text"))) + count("*") * BYTES_PER_DOCUMENT
    ).first()[0]
    return pack_pieces(
        training_pieces(docs),
        SEQUENCE_TOKENS,
        n_groups=n_bytes // BYTES_PER_PACKING_GROUP + 1,
    )


PIPELINE_STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage.

    The sequences are then assembled, shuffled and written as training shards to a new `folder`. By default it is
    created in shared storage and its path is logged. Returns the last stage's rows as stored in the shards.
    """
    docs = tables.documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    sharded_df = shuffle_into_shards(assemble_sequences(docs), N_SHARDS)
    return split_sequences(
        write_shards(sharded_df, folder or new_run_folder(spark, "training-shards"))
    )
