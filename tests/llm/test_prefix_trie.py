"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from counterflow.llm.columns import WORD_PATTERN
from counterflow.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import CLASHING_NAMES, sort_nulls_first, generate_text
from tests.support import rows, create_df


def group_turns_by_conversation(records):
    """Map each conversation ID to its ordered (role, text) pairs."""
    conversations = defaultdict(list)
    for conv_id, _, *message in sort_nulls_first(
        [(c, turn, role or "", text or "") for c, turn, role, text in records]
    ):
        conversations[conv_id].append(tuple(message))
    return dict(conversations)


def build_reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        parents = [path[:-1] for path in subtree if path != prefix]
        words_saved = sum(
            (len(ids_by_prefix[path]) - 1) * len(re.findall(WORD_PATTERN, path[-1][1]))
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if conv_id is not None and len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            words_saved,
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_conv_id,
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sort_nulls_first(nodes)


def build_trie_from_records(spark, records, conv_ids=(), **options):
    turns = create_df(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    turns = turns.withColumns(
        {name: lit(name) for name in (*CLASHING_NAMES, "member", "depth", "count")}
    )
    return build_prefix_trie(
        turns, create_df(spark, [(n,) for n in conv_ids], "conv_id bigint"), **options
    )


def collect_trie_nodes(trie):
    return rows(trie.with_ending_digests().drop("node", "parent"))


@pytest.mark.parametrize("turns_per_block", [1, 4])
def test_random_branching_matches_reference_trie(spark, spread_out, turns_per_block):
    rng, conversations = random.Random(turns_per_block), [[]]
    for _ in range(80):
        prefix = rng.choice(conversations)[: rng.randrange(14)]
        conversations.append(
            prefix
            + [
                (rng.choice("ab"), "word " * rng.randrange(3))
                for _ in range(rng.randrange(5))
            ]
        )
    conversations = dict(
        zip(
            rng.sample(range(-500, 500), len(conversations)), conversations, strict=True
        )
    )
    records = [
        (conv_id, 3 * turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    assert collect_trie_nodes(
        build_trie_from_records(
            spark, records, conversations, turns_per_block=turns_per_block
        )
    ) == build_reference_trie(conversations)


def test_edge_cases_long_conversations_and_duplicates_match_reference_trie(spark):
    records = [
        (1, 5, "user", "tie"),
        (1, 5, "assistant", "tie"),
        (1, 5, "assistant", "tie"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "assistant", "tie"),
        (3, 0, "a", "1:b"),
        (4, 0, "a:1", "b"),
        *(
            (conv_id, 0, "user", generate_text(1, 110_000))
            for conv_id in (None, 2**63 - 1, -(2**63))
        ),
        (None, 1, "user", "Ünï \U0001f6b2\u00a0x"),
        *(
            (conv_id, turn, "user", f"line {min(turn, conv_id)}")
            for conv_id in (97, 120)
            for turn in range(150)
        ),
        *(
            (1000 + n, turn, "user", "the same")
            for n in range(900)
            for turn in range(2)
        ),
    ]
    trie = build_trie_from_records(spark, records)
    assert collect_trie_nodes(trie) == build_reference_trie(
        group_turns_by_conversation(records)
    )
    terminal_depths = rows(
        trie.endings.join(trie.nodes.select("node", "depth"), "node"),
        "conv_id",
        "depth",
    )
    assert terminal_depths == sort_nulls_first(
        [
            (conv_id, len(messages))
            for conv_id, messages in group_turns_by_conversation(records).items()
        ]
    )


def test_trie_is_root_only_without_turns_and_empty_without_conversations(spark):
    assert collect_trie_nodes(build_trie_from_records(spark, [], [7, 3, 7])) == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())
    ]
    assert collect_trie_nodes(build_trie_from_records(spark, [])) == []
