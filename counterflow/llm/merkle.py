"""A Merkle manifest of a dataset: one root for all rows, a subroot per group, and an inclusion proof per row.

Leaves are indexed by a distributed sort and split into aligned chunks, each a complete subtree hashed by one task.
The chunk roots form the next tier, and proofs propagate down through the same tiers, so only the root is ever
collected. Digests are lowercase hex, and a parent is the SHA-256 of its children's concatenated hex digests.

Each parent saves a copy of the hash state (the midstate) before each child. Recomputing it with a different digest
in a slot resumes from that midstate and hashes only the replacement and its right siblings.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
)

from counterflow.functions.numbers import integer_divide
from counterflow.operators.joins import lookup_join, salted_join
from counterflow.operators.ordering import with_preceding_aggregates
from counterflow.storage import StoragePath
from counterflow.workspace import staged

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, from the leaf up: left siblings, `SLOT_MARKER`, right siblings, `STEP_TERMINATOR`.
SLOT_MARKER = "*"
STEP_TERMINATOR = "/"

# The midstate after hashing a slot's left siblings, and the digests of its right siblings.
ResumableHash = tuple["hashlib._Hash", bytes]

_TIER_SCHEMA = "tree string, place bigint, width bigint, digest string"
_PROPAGATED_COLUMNS = ("subroot", "proof", "folded_root")


class ParentNode:
    """An internal node with its `digest`, plus a `ResumableHash` and a proof step for each child slot."""

    def __init__(self, children: Sequence[str]):
        hasher = hashlib.sha256()
        self.resumptions: list[ResumableHash] = []
        self.steps: list[str] = []
        for slot, child in enumerate(children):
            left_siblings = "".join(children[:slot])
            right_siblings = "".join(children[slot + 1 :])
            self.resumptions.append((hasher.copy(), right_siblings.encode()))
            self.steps.append(
                f"{left_siblings}{SLOT_MARKER}{right_siblings}{STEP_TERMINATOR}"
            )
            hasher.update(child.encode())
        self.digest = hasher.hexdigest()


def compute_root(digest: str, path: Iterable[ResumableHash]) -> str:
    """Compute the Merkle root from a leaf `digest` and its authentication path."""
    for midstate, right_siblings in path:
        hasher = midstate.copy()
        hasher.update(digest.encode() + right_siblings)
        digest = hasher.hexdigest()
    return digest


def parse_proof(proof: str) -> tuple[ResumableHash, ...]:
    """Parse a proof into an authentication path. Hash states cannot be pickled, so paths are serialized as proofs."""
    steps = (step.split(SLOT_MARKER) for step in proof.split(STEP_TERMINATOR)[:-1])
    return tuple(
        (hashlib.sha256(left.encode()), right.encode()) for left, right in steps
    )


def proof_siblings(proof: Column) -> Column:
    """Return a proof's sibling digests concatenated without delimiters, level by level and from left to right."""
    return replace(replace(proof, lit(SLOT_MARKER)), lit(STEP_TERMINATOR))


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: `fanout` children per parent and `chunk_levels` levels per task. Chunking does not affect digests.

    A chunk holds consecutive nodes of one `tree`, each with its `digest`, its index within the level (`place`) and
    that level's `width`.
    """

    fanout: int = 2
    chunk_levels: int = 10

    def __post_init__(self):
        if self.fanout < 2 or self.chunk_levels < 1:
            raise ValueError(
                "A parent needs at least two slots, and a chunk at least one level."
            )

    @property
    def chunk_size(self) -> int:
        return self.fanout**self.chunk_levels

    def top_of(self, chunk: pa.Table) -> pa.Table:
        """Return the chunk's root as a node of the next tier."""
        levels, (first_row,) = (
            self._levels(chunk.sort_by("place")),
            chunk.slice(0, 1).to_pylist(),
        )
        root_row = {
            "tree": first_row["tree"],
            "place": first_row["chunk"],
            "width": -(-first_row["width"] // self.chunk_size),
        }
        return pa.Table.from_pylist(
            [
                root_row
                | {"digest": levels[-1][0].digest if levels else first_row["digest"]}
            ]
        )

    def proved(self, chunk: pa.Table, chunk_root: pa.Table) -> pa.Table:
        """Extend the proof of `chunk_root` to each node, and recompute the root from any `presented` digest."""
        chunk, (root_row,) = (
            chunk.sort_by("place").drop_columns("chunk"),
            chunk_root.to_pylist(),
        )
        proofs, paths = [root_row["proof"]], [parse_proof(root_row["proof"])]
        for level in reversed(self._levels(chunk)):
            proofs = [
                step + proof
                for parent, proof in zip(level, proofs, strict=True)
                for step in parent.steps
            ]
            paths = [
                (state, *path)
                for parent, path in zip(level, paths, strict=True)
                for state in parent.resumptions
            ]
        input_digests = (
            chunk["presented"].to_pylist()
            if "presented" in chunk.column_names
            else [None] * len(chunk)
        )
        roots = [
            digest and compute_root(digest, path)
            for digest, path in zip(input_digests, paths, strict=True)
        ]
        for name, values in zip(
            _PROPAGATED_COLUMNS,
            ([root_row["subroot"]] * len(chunk), proofs, roots),
            strict=True,
        ):
            chunk = chunk.append_column(name, pa.array(values, pa.string()))
        return chunk

    def _levels(self, chunk: pa.Table) -> list[list[ParentNode]]:
        """Build the chunk's levels bottom-up. A single node still gets a parent if its level spans other chunks."""
        digests, width, levels = (
            chunk["digest"].to_pylist(),
            chunk["width"][0].as_py(),
            [],
        )
        while width > 1 and len(levels) < self.chunk_levels:
            levels.append(
                [
                    ParentNode(digests[i : i + self.fanout])
                    for i in range(0, len(digests), self.fanout)
                ]
            )
            digests, width = [parent.digest for parent in levels[-1]], -(
                -width // self.fanout
            )
        return levels


BINARY_TREE = TreeShape()


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root`, its indexed `leaves`, and the proofs of the chunk roots (`chunks`)."""

    root: str | None
    leaves: DataFrame
    chunks: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and `proof`, enough to verify it independently."""
        return self._described(self.leaves).drop("folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest. Return `proofs` plus the recomputed `folded_root` and a `verified` flag.

        Each leaf is matched to the row of `docs` with the same id, preferring an unchanged row if the id is
        duplicated. Changes to other rows do not affect its result. A row missing from `docs` has a null
        `folded_root`, and an id missing from the manifest gets one row with only `doc_id` and `verified` set.
        `verified` is false in both cases.
        """
        input_digests = staged(
            docs.select(_row_key(), leaf_digest(self.fields).alias("digest"))
        )
        ids = staged(
            input_digests.groupBy("key").agg(
                F.min("digest").alias("presented"), count("*").alias("n_rows")
            )
        )
        duplicate_ids = staged(ids.filter(col("n_rows") > 1).select("key"))
        candidates = staged(
            lookup_join(input_digests, duplicate_ids, ["key"], "left_semi").distinct()
        )
        joined = salted_join(self.leaves, ids.drop("n_rows"), ["key"], "left")
        joined = lookup_join(
            joined,
            candidates.withColumn("same", col("digest")),
            ["key", "digest"],
            "left",
        )
        leaf_proofs = self._described(
            joined.withColumn("presented", coalesce("same", "presented")).drop("same")
        )
        new_ids = ids.join(
            self.leaves.select("key").distinct().hint("merge"), "key", "left_anti"
        ).select("key.doc_id")
        is_verified = coalesce(col("folded_root") == col("root"), lit(False))
        return leaf_proofs.unionByName(new_ids, allowMissingColumns=True).withColumn(
            "verified", is_verified
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder for `load_manifest`. The `root.json` metadata file is written last."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.chunks.write.parquet(f"{folder}/chunks")
        metadata = {
            "root": self.root,
            "fields": self.fields,
            "shape": asdict(self.shape),
        }
        StoragePath(self.leaves.sparkSession, f"{folder}/root.json").create_text(
            json.dumps(metadata)
        )

    def _described(self, leaves: DataFrame) -> DataFrame:
        root = lit(self.root).cast("string").alias("root")
        proofs = _propagate_proofs([leaves], self.chunks, self.shape)
        return proofs.select(
            "key.doc_id",
            col("digest").alias("leaf"),
            "subroot",
            root,
            "proof",
            "folded_root",
        )


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = BINARY_TREE,
) -> Manifest:
    """Hash the `fields` of every row into one tree per value of `group_col`, then hash the subroots into the root.

    Leaves are sorted by `doc_id` and groups in byte order, both with nulls first. Ties on id are broken by digest,
    and duplicate rows produce duplicate leaves. A single leaf is its own subroot, and a single subroot is the root.
    An empty table has no root and no proofs. Texts are hashed map-side, one at a time, and are never shuffled.
    """
    tree = coalesce(concat(lit("+"), col(group_col).cast("string")), lit("")).alias(
        "tree"
    )
    # The input partition id is a tiebreaker that lets the sort split many identical rows across partitions.
    hashed = docs.select(
        tree,
        _row_key(),
        leaf_digest(fields).alias("digest"),
        spark_partition_id().alias("origin"),
    )
    leaves, *middle_tiers, subroots = _build_tiers(
        staged(hashed), ["key", "digest", "origin"], shape
    )
    groups = subroots.select(
        col("tree").alias("group"), lit("").alias("tree"), "digest"
    )
    *upper_tiers, root = _build_tiers(groups, ["group"], shape)

    subroot_proofs = _propagate_proofs(
        upper_tiers, root.withColumns({"subroot": lit(""), "proof": lit("")}), shape
    ).select(
        col("group").alias("tree"),
        lit(0).cast("bigint").alias("place"),
        col("digest").alias("subroot"),
        "proof",
    )
    chunk_proofs = staged(
        _propagate_proofs(middle_tiers, subroot_proofs, shape).select(
            *subroot_proofs.columns
        )
    )
    return Manifest(
        root.agg(F.max("digest")).first()[0],
        leaves.drop("origin"),
        chunk_proofs,
        fields,
        shape,
    )


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a saved manifest. Only its `root` has to be trusted, since tampered leaves or proofs do not hash to it."""
    metadata = json.loads(StoragePath(spark, f"{folder}/root.json").read_text())
    leaves, chunks = (
        spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "chunks")
    )
    return Manifest(
        metadata["root"],
        leaves,
        chunks,
        metadata["fields"],
        TreeShape(**metadata["shape"]),
    )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = (col(name).cast("string") for name in fields)
    length_prefixed = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*length_prefixed), 256)


def _row_key() -> Column:
    """Wrap `doc_id` in a struct to make a null-safe join key."""
    return struct("doc_id").alias("key")


def _build_tiers(
    nodes: DataFrame, order_by: Sequence[str], shape: TreeShape
) -> list[DataFrame]:
    """Index the `digest`s of each `tree` and hash them bottom-up into two or more tiers. The last holds the roots."""
    one = lit(1)
    tiers = [
        staged(
            with_preceding_aggregates(
                nodes,
                order_by,
                ["tree"],
                sums={"place": one},
                group_sums={"width": one},
            )
        )
    ]
    max_width = tiers[0].agg(greatest(F.max("width"), lit(2))).first()[0]
    while max_width > 1:
        tiers.append(
            staged(
                _group_by_chunk(tiers[-1], shape).applyInArrow(
                    lambda chunk: shape.top_of(chunk), _TIER_SCHEMA
                )
            )
        )
        max_width = -(-max_width // shape.chunk_size)
    return tiers


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate `proofs` down from the tier above `tiers`. Return the lowest tier with `subroot` and `proof` added."""
    for tier in reversed(tiers):
        schema = tier.withColumns(
            dict.fromkeys(_PROPAGATED_COLUMNS, lit(None).cast("string"))
        ).schema.toNullable()
        chunk_roots = proofs.select(
            "tree", col("place").alias("chunk"), "subroot", "proof"
        ).groupBy("tree", "chunk")
        proofs = (
            _group_by_chunk(tier, shape)
            .cogroup(chunk_roots)
            .applyInArrow(lambda chunk, root: shape.proved(chunk, root), schema)
        )
    return proofs


def _group_by_chunk(tier: DataFrame, shape: TreeShape) -> GroupedData:
    return tier.withColumn(
        "chunk", integer_divide(col("place"), shape.chunk_size)
    ).groupBy("tree", "chunk")
