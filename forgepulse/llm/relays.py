"""Evaluate a predicate on keys across partitions without an all-to-all shuffle.

There is one node per partition, and each key is owned by one node. A key is routed to its owner in
a few hops, each of which resolves one digit of the node id (a butterfly network). Each node
therefore has bounded fan-in and fan-out, and deduplicates the keys it forwards. The results, one
bit per key, return along the same route.
"""

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgepulse.llm.batches import run_starts

MESSAGE_SCHEMA = "node long, sender long, count long, packed binary"

# Up to this many partitions shuffle directly. Larger networks use two or more hops to limit fan-out.
_DIRECT_NODES = 16
_MAX_FAN_OUT = 128


class KeyPredicate(Protocol):
    """A predicate on keys, which are stored as the columns of a matrix of 64-bit lanes."""

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Return the owner node of each key. Sorted keys must map to sorted node ids."""

    def pack(self, receivers: np.ndarray, keys: np.ndarray) -> pa.Array:
        """Serialise sorted keys into one byte string per run of equal ``receivers``."""

    def unpack(self, payloads: pa.ChunkedArray) -> np.ndarray:
        """Deserialise all keys from byte strings produced by ``pack``."""

    def answer(self, keys: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        """Evaluate the predicate on all distinct keys a node owns, given the known duplicates."""


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their duplicate mask and each input key's index among them."""
    order = np.argsort(keys[0])
    starts = run_starts(*(sorted_keys := keys[:, order]))
    if len(starts) != len(run_starts(sorted_keys[0])):
        order = np.lexsort(keys[::-1])
        starts = run_starts(*(sorted_keys := keys[:, order]))
    counts = np.diff(starts, append=len(order))
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(np.arange(len(starts)), counts)
    return sorted_keys[:, starts], counts > 1, inverse


def unpack_replies(replies: pa.Table) -> np.ndarray:
    """Unpack a node's replies into one boolean per requested key, in key order."""
    replies = replies.sort_by("sender")
    payloads, counts = (replies[name].to_pylist() for name in ("packed", "count"))
    bits = (
        np.unpackbits(np.frombuffer(p, np.uint8), count=n)
        for p, n in zip(payloads, counts)
    )
    return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)


@dataclass(frozen=True)
class Network:
    """A butterfly network of ``fan_out ** hops`` nodes, numbered from 0."""

    fan_out: int
    hops: int

    @classmethod
    def of_at_least(cls, min_nodes: int) -> "Network":
        hops = (
            1
            if min_nodes <= _DIRECT_NODES
            else max(2, math.ceil(math.log(min_nodes, _MAX_FAN_OUT)))
        )
        return cls(math.ceil(min_nodes ** (1 / hops) - 1e-9), hops)

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def ask(
        self, predicate: KeyPredicate, node: int, keys: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build requests that route a node's sorted, distinct keys one hop towards their owners."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        target_digits, node_digit = (
            n // stride % self.fan_out for n in (predicate.homes(keys), node)
        )
        receivers = node + (target_digits - node_digit) * stride
        starts = run_starts(receivers)
        return pa.table(
            {
                "node": receivers[starts],
                "sender": np.full(len(starts), node),
                "count": np.diff(starts, append=len(receivers)),
                "packed": predicate.pack(receivers, keys),
            }
        )

    def replies(
        self, predicate: KeyPredicate, requests: DataFrame, hop: int = 1
    ) -> DataFrame:
        """Route requests from ``ask`` to their owners and return replies for ``unpack_replies``.

        A key requested by more than one node always evaluates to true.
        """

        def merge_keys(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return group_keys(predicate.unpack(messages["packed"]))

        def evaluate_requests(messages: pa.Table) -> pa.Table:
            keys, is_duplicate, inverse = merge_keys(messages)
            return _build_replies(
                messages, (predicate.answer(keys, is_duplicate) | is_duplicate)[inverse]
            )

        def forward_requests(messages: pa.Table) -> pa.Table:
            return self.ask(
                predicate, messages["node"][0].as_py(), merge_keys(messages)[0], hop
            )

        def relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
            _, is_duplicate, inverse = merge_keys(messages)
            return _build_replies(
                messages, (unpack_replies(replies) | is_duplicate)[inverse]
            )

        if hop == self.hops:
            return requests.groupBy("node").applyInArrow(
                evaluate_requests, MESSAGE_SCHEMA
            )
        forwarded = requests.groupBy("node").applyInArrow(
            forward_requests, MESSAGE_SCHEMA
        )
        replies_by_node = self.replies(predicate, forwarded, hop + 1).groupBy("node")
        requests_by_node = requests.toDF(*requests.columns).groupBy("node")
        return requests_by_node.cogroup(replies_by_node).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )


def _build_replies(messages: pa.Table, results: np.ndarray) -> pa.Table:
    results_by_message = np.split(results, np.cumsum(messages["count"].to_numpy())[:-1])
    headers = {
        "node": messages["sender"],
        "sender": messages["node"],
        "count": messages["count"],
    }
    return pa.table(
        headers
        | {"packed": [np.packbits(bits).tobytes() for bits in results_by_message]}
    )
