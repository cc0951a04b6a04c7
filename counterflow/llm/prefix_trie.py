"""Build a trie of all conversation prefixes using SQL ROLLUP.

Each turn is hashed to a short id, and each conversation is split into blocks: rows with one id column per position.
A rollup over those columns yields one group per distinct prefix, with its depth derived from `grouping_id`. Each
subsequent block is keyed by the last node of the previous block. Node ids are running sums of block hashes, so all
block keys are computed at once and the number of shuffles does not depend on conversation length.

A node's owner is its member with the smallest id, which also owns every later node on its own path. The first rollup
finds the depth at which each conversation becomes the owner. This lets the second rollup compute every subtree sum
as a sum over members.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from counterflow.functions.numbers import integer_divide
from counterflow.llm.columns import text_or_empty, word_count
from counterflow.operators.joins import lookup_join, salted_join
from counterflow.operators.ordering import with_preceding_aggregates, with_row_number
from counterflow.workspace import staged

TURNS_PER_BLOCK = 4

_TURN_ID_BYTES = 16
_NODE_ID_TYPE = "decimal(38,0)"
_IDS_PER_PIECE_BITS = 8
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    `nodes` has `node`, `parent`, `depth`, `conv_id` (smallest member id), `parent_conv_id` (the same for the parent),
    `n_convs`, `n_children`, and the subtree aggregates `n_leaves` and `saved_tokens` (the number of words saved by
    processing each node only once). `endings` maps each `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the sorted, comma-joined ids of conversations ending there.

        The id list is serialized in small chunks in parallel. Only the hashing, which is sequential, streams
        through a single task. Null ids are excluded.
        """
        ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).cast("binary")
        chunk_id = shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("piece")
        chunks = self.endings.dropna().groupBy("node", chunk_id).agg(ids.alias("ids"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        digests = sorted_chunks.mapInArrow(
            _combine_digests, f"node {_NODE_ID_TYPE}, ends_sha256 string"
        )
        nodes_with_digests = self.nodes.join(digests.hint("merge"), "node", "left")
        return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the trie from rows with `conv_id`, `turn`, `role` and `text`. Turns are compared by role and text.

    `conversations` may include ids with no turns; these end at the root. A null role or text is treated as empty.
    Null turn numbers sort first, ties are broken by role and text, and duplicate rows count as separate turns. Rows
    with a null `conv_id` form one conversation, whose id sorts last. With no conversations, the trie has no root.
    Texts are held in memory one at a time, and only the texts of tied turns are shuffled.
    """
    if turns_per_block < 1:
        raise ValueError("A block must hold at least one turn.")
    blocks = staged(_build_blocks(_number_turns(turns), conversations, turns_per_block))
    with_ownership = salted_join(
        blocks, _summarize_node_ownership(blocks, turns_per_block), ["member"], "left"
    )
    nodes = staged(_build_nodes(with_ownership, turns_per_block))

    # The owner cannot change below a single-member node, so only shared nodes need a lookup.
    shared_nodes = nodes.filter(col("n_convs") > 1).select(
        col("node").alias("parent"), col("owner").alias("above")
    )
    parent_owner = when(col("depth") > 0, coalesce("above", "owner"))
    output_nodes = lookup_join(nodes, shared_nodes, ["parent"], "left").select(
        col("owner").try_cast("bigint").alias("conv_id"),
        "depth",
        parent_owner.try_cast("bigint").alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens", "node", "parent"),
    )
    last_blocks = blocks.filter(col("base") + size("ids") == col("n_turns"))
    conv_id = col("member").try_cast("bigint").alias("conv_id")
    return PrefixTrie(
        output_nodes,
        last_blocks.select(conv_id, _descendant_node_id(col("ids")).alias("node")),
    )


def _member_key() -> Column:
    """Return a non-null key for the conversation id."""
    return coalesce(
        col("conv_id").cast("decimal(19,0)"), lit(str(2**63)).cast("decimal(19,0)")
    ).alias("member")


def _number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `member`, 1-based `depth`, content `id` and word count (`words`)."""
    role, text = col("role"), col("text")
    turn_key = struct("turn").alias("place")
    rows = turns.select(
        _member_key(),
        turn_key,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    ties = staged(rows.groupBy("member", "place").count().filter(col("count") > 1))
    content_hash = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    hashed_turns = lookup_join(rows, ties, ["member", "place"], "left").select(
        "member",
        "place",
        when(col("count") > 1, struct(role, text, spark_partition_id())).alias(
            "tie_break"
        ),
        substring(content_hash, 1, _TURN_ID_BYTES).alias("id"),
        word_count(text).alias("words"),
    )
    return with_row_number(
        staged(hashed_turns), "depth", ["place", "tie_break"], ["member"]
    )


def _build_blocks(
    turns: DataFrame, conversations: DataFrame | None, block_size: int
) -> DataFrame:
    """Group turn `ids` and `words` into blocks at offset `base`, with the `prior` node and preceding word count."""
    base = integer_divide(col("depth") - 1, block_size) * block_size
    keyed = turns.select("member", base.alias("base"), "depth", "id", "words")
    if conversations is not None:
        keyed = keyed.unionByName(
            conversations.select(_member_key(), lit(0).alias("base")),
            allowMissingColumns=True,
        )
    sorted_turns = sort_array(
        collect_list(when(col("id").isNotNull(), struct("depth", "id", "words")))
    )
    blocks = keyed.groupBy("member", "base").agg(
        sorted_turns.id.alias("ids"),
        sorted_turns.words.alias("words"),
        zeroifnull(F.sum("words")).alias("block_words"),
    )
    return with_preceding_aggregates(
        blocks,
        ["base"],
        ["member"],
        sums={"prior": _run_hash(col("ids")), "prior_words": col("block_words")},
        group_sums={"n_turns": size("ids"), "n_words": col("block_words")},
    )


def _run_hash(ids: Column) -> Column:
    """Return a 96-bit hash of the turn ids and their position, or 0 if there are no turns."""
    high = xxhash64("base", ids).cast("decimal(19,0)")
    low = F.hash("base", ids)
    return when(size(ids) > 0, high * 2**32 + low).otherwise(0).cast(_NODE_ID_TYPE)


def _descendant_node_id(ids: Column) -> Column:
    return (col("prior") + _run_hash(ids)).cast(_NODE_ID_TYPE)


def _ancestor_word_count(level: int) -> Column:
    """Count the words in the prefix ending `level` turns into the block, excluding its last turn."""
    return sum((get("words", i) for i in range(level - 1)), col("prior_words"))


def _summarize_node_ownership(blocks: DataFrame, block_size: int) -> DataFrame:
    """For each owner, return its first node's depth and ancestor word count, and whether its last node is a leaf."""
    nodes = _aggregate_by_node(
        blocks,
        block_size,
        owner=lambda _: F.min("member"),
        deepest=lambda _: F.max("n_turns"),
        words_above=lambda level: F.max(_ancestor_word_count(level)),
    )
    return nodes.groupBy(col("owner").alias("member")).agg(
        F.min("depth").alias("owns_from"),
        F.min("words_above").alias("borrowed_words"),
        bool_or(col("deepest") == col("depth")).alias("owns_leaf"),
    )


def _build_nodes(blocks: DataFrame, block_size: int) -> DataFrame:
    """Compute per-node statistics.

    Children and leaves are counted through their owners. A member saves the words of every node it does not own.
    """
    reused_words = coalesce("borrowed_words", "n_words")
    return _aggregate_by_node(
        blocks,
        block_size,
        owner=lambda _: F.min("member"),
        n_convs=lambda _: count("*"),
        n_children=lambda level: count_if(
            (col("base") + level + 1).between(col("owns_from"), col("n_turns"))
        ),
        n_leaves=lambda _: count_if("owns_leaf"),
        saved_tokens=lambda level: F.sum(
            greatest(reused_words - _ancestor_word_count(level), lit(0))
        ),
    )


def _aggregate_by_node(
    blocks: DataFrame, block_size: int, **aggregates: Callable[[int], Column]
) -> DataFrame:
    """Return one row per `node`, with its `parent`, `depth` and the `aggregates` over its members.

    Each aggregate is a function of the node's level within the block.
    """
    turn_columns = [f"turn_{position}" for position in range(block_size)]
    keys = {"start": struct("base", "prior")} | {
        name: get("ids", i) for i, name in enumerate(turn_columns)
    }
    n_grouped = (block_size - bit_count(grouping_id())).alias("level")
    by_level = (
        array(*map(agg_fn, range(block_size + 1))).alias(name)
        for name, agg_fn in aggregates.items()
    )
    groups = blocks.withColumns(keys).rollup(*keys).agg(n_grouped, *by_level)

    level = col("level")
    ids = array(*turn_columns)
    is_root = (level == 0) & (col("base") == 0)
    # Apart from the root, groups that end in a short block's padding or before a block's first turn are not nodes.
    nodes = groups.select("start.*", "*").filter(
        is_root | get(ids, level - 1).isNotNull()
    )
    return nodes.select(
        _descendant_node_id(F.slice(ids, 1, level)).alias("node"),
        when(
            ~is_root, _descendant_node_id(F.slice(ids, 1, greatest(level - 1, lit(0))))
        ).alias("parent"),
        (col("base") + level).alias("depth"),
        *(get(name, level).alias(name) for name in aggregates),
    )


def _combine_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(chunks)[1])
        for _, ids in chunks:
            digest.update(b"," + ids)
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True)
    )
    digests = (
        {"node": node, "ends_sha256": hash_chunks(chunks)}
        for node, chunks in groupby(rows, itemgetter(0))
    )
    while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            batch_rows,
            pa.schema({"node": pa.decimal128(38), "ends_sha256": pa.string()}),
        )
