"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A BK-tree keeps each child under an edge that is the child's Hamming distance to its parent; a search
within a radius follows only edges that differ from the distance to the sought code by at most the
radius.  Codes that differ in few bits agree in whole blocks of bits, so the codes are dealt into one
shard for each value of such blocks, and every shard has its own small tree in the task that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.session import reliable_checkpoint

BITS = 64
#: Codes whose trees are planted together, and searches that are followed at once.
FOREST_CODES = 400_000
FRONTIER = 1_000_000
#: Shingles whose bits are counted at once.
SHINGLES = 65_536


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of all word shingles, repeats included: a bit is set if it is in over half the hashes.

    A text of fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(len(words), shingle_words) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES):
        ones += np.unpackbits(hashes[at : at + SHINGLES].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint of the whole text as a signed 64-bit integer."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "code"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(codes, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, code long")


class Forest:
    """BK-trees over distinct codes, one for each value of ``tree``, grown level by level."""

    def __init__(self, codes: np.ndarray, tree: np.ndarray):
        """``tree`` is sorted; the first code of each value is the root."""
        self.codes = codes
        _, roots, own = np.unique(tree, return_index=True, return_inverse=True)
        self.root = roots[own]
        above, left = self.root.copy(), np.setdiff1d(np.arange(len(codes)), roots)
        edges, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(left):
            edge = above[left] * (BITS + 1) + np.bitwise_count(codes[left] ^ codes[above[left]])
            edge, first, own = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge)
            nodes.append(left[first])
            above[left] = left[first][own]
            left = np.delete(left, first)
        edge, node = np.concatenate(edges), np.concatenate(nodes)
        order = np.argsort(edge)
        self.edges, self.nodes = edge[order], node[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of codes of one tree within ``radius``, each once, in pieces of bounded size."""
        pieces = [(np.arange(len(self.codes)), self.root)]
        while pieces:
            sought, node = pieces.pop()
            if len(sought) > FRONTIER:
                half = len(sought) // 2
                pieces += [(sought[:half], node[:half]), (sought[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.codes[sought] ^ self.codes[node]).astype(np.int64)
            close = (distance <= radius) & (sought > node)
            if close.any():
                yield sought[close], node[close]
            lower = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 1))
            upper = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            count = upper - lower
            total = int(count.sum())
            if total:
                offset = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                pieces.append((np.repeat(sought, count), self.nodes[np.repeat(lower, count) + offset]))


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups that the pairs ``a``, ``b`` link one label, the smallest."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label[:] = label[label]


def near_codes(codes: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct codes within ``radius`` bits of each other.

    The 64 bits are cut into ``blocks``; two such codes agree in at least ``blocks - radius`` of
    them.  Within a shard each group of linked codes gives one link per code to its first, so a large
    group of copies gives few.  More blocks make smaller shards and more of them: 4 suit up to some
    hundred million codes, 6 far more.
    """
    width = -(-BITS // blocks)
    block = [((1 << min(width, BITS - at)) - 1) << at for at in range(0, BITS, width)]
    masks = [sum(chosen) for chosen in combinations(block, blocks - radius)]
    signed = [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    dealt = codes.select("code", F.explode(keys).alias("shard"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, shard in _whole_shards(batches):
            forest = Forest(code.view(np.uint64), shard)
            label = np.arange(len(code))
            for a, b in forest.near(radius):
                unite(label, a, b)
            linked = np.flatnonzero(label != np.arange(len(code)))
            yield pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[label[linked]])], ["a", "b"])

    return dealt.repartition("shard").sortWithinPartitions("shard", "code").mapInArrow(links, "a long, b long")


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join sorted batches into pieces of about ``FOREST_CODES`` codes that end where a shard ends."""
    codes, shards = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        codes = np.concatenate((codes, batch["code"].to_numpy()))
        shards = np.concatenate((shards, batch["shard"].to_numpy()))
        cut = np.searchsorted(shards, shards[-1]) if len(shards) >= FOREST_CODES else 0
        if cut:
            yield codes[:cut], shards[:cut]
            codes, shards = codes[cut:], shards[cut:]
    if len(codes):
        yield codes, shards


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph: ``node`` and ``root``, its component's smallest node, for linked nodes.

    Every round first ties the larger neighbours of each node to its smallest neighbour, then the
    smaller ones, until each component is a star around its smallest node.  Rounds grow with the
    logarithm of the graph's size; each is written to the shared checkpoint folder.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("a", "least").alias("least"))
        tied = both.join(least, F.col("a") == F.col("at"))
        if larger:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = tied.select("a", F.col("least").alias("b"))
        return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a > b").distinct()

    edges = reliable_checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
        edges = reliable_checkpoint(star(star(edges, True).where("a > b").distinct(), False))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``code`` and ``component_id``, the smallest ID in the group.  Null and empty
    texts share fingerprint 0 and are linked like any other.  Rows that repeat an ID each get a row;
    null IDs take part but never name a group with other IDs.
    """
    coded = reliable_checkpoint(fingerprints(docs, shingle_words))
    codes = reliable_checkpoint(coded.groupBy("code").agg(F.min("doc_id").alias("first")))
    roots = connected(near_codes(codes, radius))
    linked = codes.join(roots, F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("root", "code"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.select(F.col("code").alias("_code"), F.col("root").alias("_root")).join(groups, F.col("_root") == F.col("root"))
    return coded.join(named, F.col("code") == F.col("_code")).select("doc_id", "code", "component_id")
