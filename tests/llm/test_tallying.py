from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, xxhash64

from counterflow.llm.tallying import MAX_COUNT, TagCountExchange, merge_tag_counts
from tests.support import rows, create_df


def make_tag_counter(exchange):
    return lambda chunk: np.unique(
        exchange.tags_of(chunk["hash"].to_numpy().view(np.uint64)), return_counts=True
    )


def collect_exchange_results(exchange, chunks):
    def decode_messages(messages):
        tags, counts = merge_tag_counts(messages)
        chunk = np.full(len(tags), messages["receiver"][0].as_py())
        return pa.table(
            {"chunk": chunk, "tag": tags.astype(np.int64), "n": counts.astype(np.int64)}
        )

    responses = exchange.repeated_tags(chunks, make_tag_counter(exchange))
    return rows(
        responses.applyInArrow(decode_messages, "chunk bigint, tag bigint, n bigint")
    )


@pytest.mark.parametrize(
    ("n_chunks", "fanout", "n_hops"),
    [(1, 256, 1), (23, 256, 1), (23, 5, 2), (23, 3, 3)],
)
def test_exchange_matches_reference_counts(spark, n_chunks, fanout, n_hops):
    rng = np.random.default_rng(n_hops)
    hash_pool = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *rng.integers(-(2**63), 2**63, 1500).tolist(),
    ]
    hashes = [
        *(hash_pool[i] for i in rng.integers(len(hash_pool), size=2000)),
        *hash_pool[:4] * 2,
        *[hash_pool[9]] * 1000,
    ]
    # Leave some chunks empty.
    chunk_ids = rng.choice(
        [chunk for chunk in range(n_chunks) if chunk % 7 != 3], len(hashes)
    ).tolist()
    exchange = TagCountExchange(n_chunks, 3, fanout)
    tags = exchange.tags_of(np.array(hashes).view(np.uint64)).tolist()
    totals = Counter(tags)
    expected = {
        (chunk, tag, totals[tag])
        for chunk, tag in zip(chunk_ids, tags, strict=True)
        if totals[tag] > 1
    }
    chunks = create_df(
        spark, list(zip(chunk_ids, hashes, strict=True)), "chunk int, hash bigint"
    )
    assert exchange.n_hops == n_hops
    assert collect_exchange_results(exchange, chunks) == sorted(expected)


def test_tag_count_saturates_at_max_count(spark):
    chunks = spark.range(2 * MAX_COUNT + 2).select(
        (col("id") % 4).cast("int").alias("chunk")
    )
    actual = collect_exchange_results(
        TagCountExchange(4, 2, fanout=2),
        chunks.withColumn("hash", lit(7).cast("bigint")),
    )
    assert actual == [(chunk, 7, MAX_COUNT) for chunk in range(4)]


@pytest.mark.parametrize("n_chunks", [16, 64])
def test_messages_per_chunk_are_bounded_in_each_hop(spark, n_chunks):
    chunk = (col("id") % n_chunks).cast("int").alias("chunk")
    chunks = spark.range(500 * n_chunks).select(chunk, xxhash64("id").alias("hash"))
    exchange = TagCountExchange(n_chunks, 4, fanout=4)
    for messages in exchange.hops(chunks, make_tag_counter(exchange)):
        receiver_stats = rows(
            messages.groupBy("receiver").agg(count("*"), F.sum(length("counts")) / 2)
        )
        assert len(receiver_stats) == n_chunks
        assert all(
            n_messages == 4 and n_tags < 650 for _, n_messages, n_tags in receiver_stats
        )


def test_exchange_scales_to_100_tb_with_three_hops():
    exchange = TagCountExchange(10**14 // 2**23, n_tasks=200_000)
    assert (exchange.n_hops, exchange.radix) == (3, 229)
    assert exchange.tags_of(np.array([2**64 - 1], np.uint64)).tolist() == [
        229**3 * 2**32 - 1
    ]
