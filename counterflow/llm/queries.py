"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from counterflow.llm import tables
from counterflow.llm.columns import text_or_empty
from counterflow.llm.exact_dedup import find_exact_duplicates
from counterflow.llm.language import predict_language, train_language_model
from counterflow.llm.mixing import plan_mix
from counterflow.llm.near_dedup import find_near_duplicates
from counterflow.llm.packing import pack_pieces
from counterflow.llm.quality import (
    MIN_QUALITY_SCORE,
    quality_score,
    train_quality_model,
)
from counterflow.llm.secrets import (
    EXAMPLE,
    LIVE,
    RULES,
    scan_secrets,
    format_spans,
    expand_to_full_matches,
)
from counterflow.llm.sharding import shuffle_into_shards
from counterflow.llm.spot_signatures import find_matching_classes
from counterflow.llm.suffix_dedup import remove_repeated_passages
from counterflow.llm.tokenizing import tokenize_and_split, get_tokenizer_path

N_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
PASSAGE_BYTES = 50
PROBE_STEP = 50


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on 4-word shingles, keeping the smallest id per cluster."""
    return find_near_duplicates(tables.documents(spark, data_dir), shingle_words=4)


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for similar fingerprints, using every 50th document id as a probe."""
    return find_matching_classes(
        tables.documents(spark, data_dir), col("doc_id") % PROBE_STEP == 0
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards with equal row counts."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = tables.documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return shuffle_into_shards(doc_metadata, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return packing_plan(tables.documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production settings, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        training_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` with the production settings and split the token ids into pieces that fit in a sequence."""
    return tokenize_and_split(
        docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = tables.documents(spark, data_dir)
    prediction = predict_language(
        train_language_model(docs.filter(~tables.held_out())), col("text")
    )
    predicted = docs.select(
        "doc_id", tables.held_out().alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(
        tables.documents(spark, data_dir), SOURCE_WEIGHTS, [MIX_SHARE]
    ).report(MIX_SHARE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = tables.documents(spark, data_dir)
    model = train_quality_model(docs, tables.read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        tables.held_out().alias("held_out"),
        quality_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id per group."""
    return find_exact_duplicates(tables.documents(spark, data_dir), keep="largest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing every 50-byte substring that occurs in an earlier document."""
    return remove_repeated_passages(
        tables.documents(spark, data_dir), PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, treating each source as an owner and each document as a repository.

    An assignment's span covers the full match, starting at the variable name.
    """
    scan = scan_secrets(
        tables.documents(spark, data_dir), owner=col("source"), repository=col("doc_id")
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return scan.documents.withColumn(
        "findings", expand_to_full_matches(col("findings"))
    ).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in RULES if rule.conclusive),
        sha2(
            format_spans(F.filter("findings", lambda finding: finding.conclusive)), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )
