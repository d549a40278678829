"""Removal of lines that many documents share.

Line keys found in enough documents go into an index of shards.  A shard is a minimal perfect hash:
a function that numbers its keys without gaps and stores no key, beside arrays with each key's
fingerprint, document count and keeper.  The shards are sent to the tasks that read the documents,
block by block, so no line is ever joined and a line that is in every document costs no more than
any other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.session import reliable_checkpoint

SPACE = " \t\n\x0b\x0c\r"
#: Keys in one shard, about 25 bytes each, and bytes of shards that are sent to the tasks at once.
SHARD_KEYS = 250_000
BLOCK_BYTES = 96 << 20
#: Stands for a null document ID; it is lower than any other.
NO_ID = -(2**63)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_mix(high + np.uint64(level) * low) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers a fixed set of distinct 128-bit keys 0, 1, 2, ... without storing them.

    Each level hashes the keys that are left into a bit array with a place per key; a key alone at
    its place stays there and the others move on.  A key's number is the count of set bits before
    its own.  A key outside the set gets -1 or the number of some key.
    """

    def __init__(self, levels: list[tuple[int, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        left, numbered = np.arange(len(high)), 0
        while len(left):
            size = -(-len(left) // 64) * 64
            place = _places(high[left], low[left], len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone).view(">u8").astype(np.uint64)
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            levels.append((size, bits, numbered + np.concatenate(([0], ones[:-1]))))
            numbered += int(ones[-1])
            left = left[~alone[place]]
        return cls(levels)

    def number(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        result = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (size, bits, before) in enumerate(self.levels):
            place = _places(high[left], low[left], level, size)
            # The bits of the word up to and with the key's own.
            upto = bits[place >> 6] >> (63 - (place & 63)).astype(np.uint64)
            own = (upto & np.uint64(1)).astype(bool)
            result[left[own]] = before[place[own] >> 6] + np.bitwise_count(upto[own]) - 1
            left = left[~own]
        return result


def line_key(line: str, least_chars: int) -> bytes | None:
    """The line without white space at its ends and with A to Z in lower case, if long enough."""
    key = line.strip(SPACE)
    return key.encode().lower() if len(key) >= least_chars else None


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for k in keys), ">u8").astype(np.uint64)
    return pairs[::2], pairs[1::2]


def shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """Hashes of line keys in at least ``least_docs`` documents: ``high``, ``low``, ``docs``, ``keeper``.

    ``keeper`` is the largest ID of a document that holds the line.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].fill_null(NO_ID).to_pylist(), batch["text"], strict=True):
                own = {line_key(line, least_chars) for line in (text.as_py() or "").split("\n")} - {None}
                found += own
                ids += [doc_id] * len(own)
            high, low = _hashes(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(ids, pa.int64())],
                ["high", "low", "doc_id"],
            )

    hashed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "high long, low long, doc_id long")
    return (
        hashed.groupBy("high", "low")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= least_docs)
    )


def build_index(lines: DataFrame) -> DataFrame:
    """Shards of the index: ``shard``, ``shards`` (their number) and ``index``, the shard itself.

    ``lines`` comes from :func:`shared_lines`; it is read twice.
    """
    shards = lines.count() // SHARD_KEYS + 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        high, low = (group[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        numbers = PerfectHash.build(high, low)
        order = np.argsort(numbers.number(high, low))
        arrays = low[order], group["docs"].to_numpy(np.uint32)[order], group["keeper"].to_numpy()[order]
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "index": [pickle.dumps((numbers.levels, *arrays))]})

    keyed = lines.withColumn("shard", F.pmod("high", F.lit(shards)))
    return keyed.groupBy("shard").applyInPandas(build, "shard long, index binary").withColumn("shards", F.lit(shards))


def _blocks(index: DataFrame) -> Iterator[dict]:
    """Shards by number, in dictionaries of about ``BLOCK_BYTES``."""
    block, size = {}, 0
    for row in index.toLocalIterator():
        if size and size + len(row["index"]) > BLOCK_BYTES:
            yield block
            block, size = {}, 0
        block[row["shard"]], size = bytes(row["index"]), size + len(row["index"])
    if block:
        yield block


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """Drop lines that many documents share from all of these but the one with the largest ID.

    Returns ``doc`` (a struct of all columns of ``docs`` but ``text``), ``text`` with the lines that
    stay, ``n_lines`` before dropping and ``n_dropped``.  Lines are compared without white space at
    their ends and without regard to the case of A to Z; lines under ``least_chars`` characters stay.
    A null text is one empty line and stays null.  Rows with one ID count as several documents and
    all keep the lines that the ID keeps; null IDs rank lowest.
    """
    index = reliable_checkpoint(build_index(reliable_checkpoint(shared_lines(docs, least_docs, least_chars))))
    shards = (index.agg(F.max("shards")).first()[0]) or 1
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    n_lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(1)).cast("long")
    result = docs.select(
        F.struct(*others).alias("doc"), F.col("doc_id").cast("long").alias("id"), "text", n_lines.alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")
    )
    for number, block in enumerate(_blocks(index)):
        if number:
            # One block at a time is in memory.
            result = reliable_checkpoint(result)
        result = result.mapInArrow(_dropper(docs.sparkSession.sparkContext.broadcast(block), shards, least_chars), result.schema)
    return result.drop("id")


def _dropper(block, shards: int, least_chars: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {shard: pickle.loads(data) for shard, data in block.value.items()}
        for batch in batches:
            ids = batch["id"].fill_null(NO_ID).to_numpy()
            texts = batch["text"].to_pylist()
            split = [(text or "").split("\n") for text in texts]
            keyed = [(d, n, key) for d, own in enumerate(split) for n, line in enumerate(own) if (key := line_key(line, least_chars))]
            high, low = _hashes([key for *_, key in keyed])
            doc = np.array([d for d, *_ in keyed], np.int64)
            home = np.mod(high.view(np.int64), shards)
            gone = np.zeros(len(keyed), bool)
            for shard, (levels, fingerprints, _, keepers) in index.items():
                asked = np.flatnonzero(home == shard)
                at = PerfectHash(levels).number(high[asked], low[asked])
                known = (at >= 0) & (fingerprints[at] == low[asked])
                gone[asked] = known & (keepers[at] != ids[doc[asked]])
            dropped = np.bincount(doc[gone], minlength=len(texts))
            for place in np.flatnonzero(gone):
                d, n, _ = keyed[place]
                split[d][n] = None
            for d in np.flatnonzero(dropped):
                texts[d] = "\n".join(line for line in split[d] if line is not None)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(texts, batch["text"].type)
            columns["n_dropped"] = pa.array(batch["n_dropped"].to_numpy() + dropped, pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return drop
