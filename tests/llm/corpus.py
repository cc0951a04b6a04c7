"""Small synthetic corpora for tests."""

import random
import re
from functools import cache
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from counterflow.llm.spot_signatures import ANCHORS, LONG_SPAN_LENGTH
from tests.support import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = "row key hash content size lot node rank chunk run kept score origin place group part a.b".split()


def generate_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    content_words = (
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else word
        for word in content_words
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return records with null and duplicate IDs, duplicate rows, and null, blank, short, non-ASCII and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "Two words"),
        (5, "two  WORDS\n"),
        (6, "Ünï côdé 漢字 \U0001f6b2 \x00 " * 9),
        (7, generate_text(1, 60)),
        (7, generate_text(1, 60)),
        (7, generate_text(2, 60)),
        (-(2**63), generate_text(2, 60)),
        (None, generate_text(1, 60)),
        (None, generate_text(3, 60)),
        (None, None),
        (8, generate_text(4, 110_000)),
        (9, "a" * 3000),
    ]


def create_documents_df(
    spark: SparkSession, records: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition documents DataFrame with colliding column names that operators must safely ignore."""
    docs = create_df(spark, records, f"doc_id bigint, text string{extra_schema}")
    return docs.repartition(3).withColumns({name: lit(name) for name in CLASHING_NAMES})


def sort_nulls_first(records: list[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


@cache
def spot_chains(text: str | None) -> set[tuple]:
    """Return the spot signatures of a text as word tuples rather than hashes."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    is_anchor = [word in ANCHORS for word in words]
    chains = {
        (
            words[i],
            *islice((words[j] for j in range(i, len(words)) if not is_anchor[j]), 2),
        )
        for i in range(len(words) - 1)
        if is_anchor[i] and not is_anchor[i + 1]
    }
    for is_anchor_span, indices in groupby(range(len(words)), is_anchor.__getitem__):
        span = [] if is_anchor_span else list(indices)
        if len(span) >= LONG_SPAN_LENGTH or 2 * len(span) > len(words):
            chains |= {tuple(words[i : i + 3]) for i in span}
    return (
        chains
        or {tuple(words[i : i + 3]) for i in range(len(words))}
        or ({(text,)} if text else set())
    )


def spot_signature_similarity(left: str | None, right: str | None) -> float:
    union = spot_chains(left) | spot_chains(right)
    return len(spot_chains(left) & spot_chains(right)) / len(union) if union else 1.0
