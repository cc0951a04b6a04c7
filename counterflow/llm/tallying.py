"""Distributed tag counting that tells each chunk of a corpus which of its tags occur more than once.

A tag takes about three bytes in a message and ten times that as a Spark row, so tags are batched into messages. If
every chunk wrote to every bucket, the message count would grow quadratically with the corpus and batches would shrink
to single tags. Instead, tags are routed over a few hops, each a shuffle that groups them by one more digit of their
bucket and sums the counts of equal tags. Replies follow the reverse route. Each group therefore sends and receives a
bounded number of messages and holds about as many tags as one chunk, regardless of corpus size or tag skew.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from counterflow.llm import arrays

# Three hops at this fanout support 16 million chunks.
FANOUT = 256
MAX_COUNT = 2**16 - 1

# Distinct tags in ascending order, and the count of each.
TagCounts = tuple[np.ndarray, np.ndarray]

_BITS_PER_BUCKET = np.uint64(32)
_MESSAGE_SCHEMA = "sender int, receiver int, lowest bigint, gaps binary, counts binary"
_MESSAGE_FIELDS = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "lowest": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class TagCountExchange:
    """Exchanges tag counts between `n_chunks` chunks, numbered from 0, using `n_tasks` shuffle partitions."""

    n_chunks: int
    n_tasks: int
    fanout: int = FANOUT

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError(
                "A hop must divide the tags between at least two receivers."
            )

    @property
    def n_hops(self) -> int:
        return next(
            n_hops for n_hops in count(1) if self.fanout**n_hops >= self.n_chunks
        )

    @property
    def radix(self) -> int:
        """The minimum number of receivers per hop that gives at least as many buckets as chunks."""
        return next(radix for radix in count(1) if radix**self.n_hops >= self.n_chunks)

    def tags_of(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce 64-bit hashes to a bucket plus 32 bits, keeping the collision rate independent of corpus size."""
        buckets = (hashes >> _BITS_PER_BUCKET) * np.uint64(
            self.radix**self.n_hops
        ) >> _BITS_PER_BUCKET
        return buckets << _BITS_PER_BUCKET | hashes.astype(np.uint32)

    def hops(
        self, chunks: DataFrame, count_tags: Callable[[pa.Table], TagCounts]
    ) -> list[DataFrame]:
        """Return the messages of each hop from chunks to buckets. `count_tags` receives the rows of one `chunk`."""

        def emit_chunk_counts(rows: pa.Table) -> pa.Table:
            return self._divided(rows["chunk"][0].as_py(), count_tags(rows), 0)

        def merge_and_forward(heard: DataFrame, hop: int) -> DataFrame:
            return heard.groupBy("receiver").applyInArrow(
                lambda messages: self._divided(
                    messages["receiver"][0].as_py(), merge_tag_counts(messages), hop
                ),
                _MESSAGE_SCHEMA,
            )

        hops = [
            self._delivered(
                chunks.groupBy("chunk").applyInArrow(emit_chunk_counts, _MESSAGE_SCHEMA)
            )
        ]
        for hop in range(1, self.n_hops):
            hops.append(self._delivered(merge_and_forward(hops[-1], hop)))
        return hops

    def repeated_tags(
        self, chunks: DataFrame, count_tags: Callable[[pa.Table], TagCounts]
    ) -> GroupedData:
        """Return reply messages, grouped by chunk, holding each chunk's tags with a corpus-wide count above 1.

        Apply `merge_tag_counts` to a group to get its tags and counts. Counts are capped at `MAX_COUNT`.
        A chunk without repeated tags gets no reply.
        """
        *earlier_hops, last_hop = self.hops(chunks, count_tags)
        replies = self._delivered(
            last_hop.groupBy("receiver").applyInArrow(
                _reply_with_totals, _MESSAGE_SCHEMA
            )
        )
        for requests in reversed(earlier_hops):
            cogrouped = requests.groupBy("receiver").cogroup(
                replies.groupBy("receiver")
            )
            replies = self._delivered(
                cogrouped.applyInArrow(_forward_replies, _MESSAGE_SCHEMA)
            )
        return replies.groupBy("receiver")

    def _delivered(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.n_tasks, "receiver")

    def _divided(self, sender: int, tag_counts: TagCounts, hop: int) -> pa.Table:
        """Partition tag counts into one message per receiver.

        A tag's receiver id is the sender id with one digit replaced by the matching digit of the tag's bucket.
        Each hop replaces the next digit, most significant first.
        """
        (tags, counts), radix = tag_counts, self.radix
        place_value = radix ** (self.n_hops - 1 - hop)
        receivers = (
            sender + (np.arange(radix) - sender // place_value % radix) * place_value
        )
        splits = np.searchsorted(
            tags,
            (receivers[1:] // place_value * place_value).astype(np.uint64)
            << _BITS_PER_BUCKET,
        )
        return _encode_messages(sender, receivers.tolist(), (tags, counts), splits)


def merge_tag_counts(messages: pa.Table) -> TagCounts:
    """Decode the messages and sum their counts by tag."""
    tags, counts, _ = _decode_messages(messages)
    unique_tags, inverse = np.unique(tags, return_inverse=True)
    return unique_tags, np.bincount(inverse, counts)


def _reply_with_totals(heard: pa.Table) -> pa.Table:
    tags, counts, bounds = _decode_messages(heard)
    _, inverse = np.unique(tags, return_inverse=True)
    return _build_replies(heard, tags, np.bincount(inverse, counts)[inverse], bounds)


def _forward_replies(heard: pa.Table, answers: pa.Table) -> pa.Table:
    (tags, _, bounds), (repeated_tags, totals) = _decode_messages(
        heard
    ), merge_tag_counts(answers)
    if not len(repeated_tags):
        return _MESSAGE_FIELDS.empty_table()
    indices = np.searchsorted(repeated_tags[:-1], tags)
    return _build_replies(
        heard, tags, totals[indices] * (repeated_tags[indices] == tags), bounds
    )


def _build_replies(
    heard: pa.Table, tags: np.ndarray, totals: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    is_repeated = totals > 1
    splits = np.cumsum(arrays.count_per_segment(is_repeated, bounds))[:-1]
    senders = heard["sender"].to_pylist()
    return _encode_messages(
        heard["receiver"][0].as_py(),
        senders,
        (tags[is_repeated], totals[is_repeated]),
        splits,
    )


def _encode_messages(
    sender: int, receivers: Iterable[int], tag_counts: TagCounts, splits: np.ndarray
) -> pa.Table:
    """Build one message per non-empty segment between `splits`, delta-encoding tags and omitting unused high bytes."""
    tags = tag_counts[0]
    counts = tag_counts[1].clip(max=MAX_COUNT).astype("<u2")
    messages = []
    for receiver, msg_tags, msg_counts in zip(
        receivers, np.split(tags, splits), np.split(counts, splits), strict=True
    ):
        if len(msg_tags):
            deltas = np.diff(msg_tags, prepend=msg_tags[0]).astype("<u8")
            n_bytes = -(-int(deltas.max()).bit_length() // 8)
            planes = deltas.view(np.uint8).reshape(-1, 8)[:, :n_bytes].T
            values = (
                sender,
                receiver,
                int(msg_tags[0]),
                np.ascontiguousarray(planes).tobytes(),
                msg_counts.tobytes(),
            )
            messages.append(dict(zip(_MESSAGE_FIELDS.names, values, strict=True)))
    return pa.Table.from_pylist(messages, _MESSAGE_FIELDS)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated tags and counts of all messages, and the offsets of the message boundaries."""
    counts, byte_bounds = arrays.flatten_bytes(messages["counts"])
    bounds = byte_bounds // 2
    tags = np.zeros(bounds[-1], "<u8")
    for start, end, min_tag, deltas in zip(
        bounds[:-1], bounds[1:], messages["lowest"], messages["gaps"], strict=True
    ):
        msg_tags = tags[start:end]
        planes = np.frombuffer(deltas.as_py(), np.uint8).reshape(-1, end - start)
        for byte_idx, plane in enumerate(planes):
            msg_tags.view(np.uint8)[byte_idx::8] = plane
        msg_tags[0] = min_tag.as_py()
        np.cumsum(msg_tags, out=msg_tags)
    return tags, counts.view("<u2"), bounds
