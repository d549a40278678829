"""How filters of documents interact: what each removes, alone, after others and in every order.

Each document is judged by all filters at once, which gives it a mask with a bit per filter that it fails.
What any order of filters removes at any step follows from the number of documents with each mask, so the
orders are worked out on that small table.

One filter fails a text that a document with a smaller ID has too.  A counting Bloom filter over hashes of
all texts clears those that are certainly alone; only the others are grouped to find each text's smallest ID.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.llm.text import UPPER, stored

#: Filters by letter: too few words, too few different words, too many capitals, symbols, a copied text.
FILTERS = "ABCDE"
SYMBOL = re.compile(rb"[#$%&*|]")
#: Bytes of UTF-8 that do not begin a character.
INNER_BYTES = bytes(range(0x80, 0xC0))
#: Counters for each document and hash functions.  With more documents than ``MOST_COUNTERS`` allow for,
#: fewer texts are cleared, and the result stays the same.
COUNTERS, HASHES, MOST_COUNTERS = 8, 3, 1 << 26
#: Tasks over which documents with one text are spread.
SPREAD = 16
#: Counters in one piece of a sketch while sketches are merged.
PIECE = 1 << 16
VERDICTS = "doc_id long, part string, mask int, text_key binary"


def failed_filters(text: bytes) -> int:
    """Mask of the filters A to D that a text in UTF-8 fails."""
    words = text.split()  # at ASCII white space only, as these are bytes
    characters = len(text.translate(None, INNER_BYTES))
    capitals = len(text) - len(text.translate(None, UPPER.encode()))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * characters) << 2
        | (SYMBOL.search(text) is not None) << 3
    )


def judge_documents(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``mask`` of filters A to D, and ``text_key``, the SHA-256 of the whole text.

    A null text is an empty one, and a null ``part`` the empty string.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch["text"]]
            masks = pa.array([failed_filters(t) for t in texts], pa.int32())
            keys = pa.array([sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], masks, keys], ["doc_id", "part", "mask", "text_key"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), text.alias("text"))
    return plain.mapInArrow(judge, VERDICTS)


def _counters_of(keys: pd.Series, counters: int) -> np.ndarray:
    """The counters of each text, a row for each hash function."""
    words = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 4)[:, :HASHES]
    return (words % np.uint64(counters)).astype(np.int64).T


def text_sketch(judged: DataFrame) -> np.ndarray:
    """Counting Bloom filter of all texts; counters stop at 2.

    Every task counts its own texts.  The pieces of their sketches are added up in Spark, and the driver gets
    the sum, at most ``MOST_COUNTERS`` bytes.
    """
    wanted = COUNTERS * max(1, judged.count())
    counters = min(MOST_COUNTERS, -(-wanted // PIECE) * PIECE)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros(counters, np.uint8)
        for batch in batches:
            for places in _counters_of(batch["text_key"], counters):
                # Two texts of a batch may share a counter, so equal places are counted first.
                at, times = np.unique(places, return_counts=True)
                sketch[at] = np.minimum(2, sketch[at] + np.minimum(2, times))
        pieces = sketch.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pd.DataFrame({"piece": used, "counts": [pieces[n].tobytes() for n in used]})

    def add(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PIECE, np.uint8)
        for counts in pieces["counts"]:
            total = np.minimum(2, total + np.frombuffer(counts, np.uint8))
        return pd.DataFrame({"piece": [key[0]], "counts": [total.tobytes()]})

    merged = judged.select("text_key").mapInPandas(count, "piece long, counts binary").groupBy("piece").applyInPandas(add, "piece long, counts binary")
    sketch = np.zeros((counters // PIECE, PIECE), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["piece"]] = np.frombuffer(row["counts"], np.uint8)
    return sketch.reshape(-1)


def mark_possible_repeats(judged: DataFrame) -> DataFrame:
    """Add ``may_repeat``; it is false only for texts that certainly occur once."""
    sketch = judged.sparkSession.sparkContext.broadcast(text_sketch(judged))

    def often(keys: pd.Series) -> pd.Series:
        counts = sketch.value
        return pd.Series((counts[_counters_of(keys, len(counts))] > 1).all(axis=0))

    return judged.withColumn("may_repeat", F.pandas_udf(often, "boolean")("text_key"))


def mark_copies(judged: DataFrame) -> DataFrame:
    """``judged`` with the last filter in ``mask``; only texts that may repeat are grouped."""
    marked = mark_possible_repeats(judged)
    repeats = marked.where("may_repeat")
    firsts = repeats.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    copied = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    spread = repeats.withColumn("_task", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    judged_repeats = spread.join(firsts, ["text_key", "_task"]).withColumn("mask", F.col("mask") + copied * (1 << FILTERS.index("E")))
    columns = ["doc_id", "part", "mask"]
    return marked.where("not may_repeat").select(columns).union(judged_repeats.select(columns))


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents of each part with each mask: ``part``, ``mask``, ``docs``, ``good`` and ``toxic``.

    ``good`` and ``toxic`` count those that ``labels`` (``doc_id``, ``quality``, ``toxic``) calls so in any row.
    """
    judged = mark_copies(stored(judge_documents(docs, part), "judged"))
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("_good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("_toxic"),
    )
    return (
        judged.join(known, F.col("doc_id") == F.col("_labelled"), "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("docs"), F.count_if("_good").alias("good"), F.count_if("_toxic").alias("toxic"))
    )


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does in every order: ``part``, ``filter_order``, ``step`` and numbers of documents.

    ``counts`` comes from :func:`mask_counts`.  ``kept`` are left after the step and ``removed`` by it;
    ``redundant`` fail its filter but were removed earlier, ``unique_fails`` fail no other filter; ``good_lost``
    and ``toxic_lost`` are the removed ones with these labels.  ``shapley`` adds up what the filter removes,
    at any step, over all orders.
    """
    steps = [
        ("".join(order), n + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(f) for f in order[:n]))
        for order in permutations(FILTERS)
        for n, letter in enumerate(order)
    ]
    every_step = F.from_json(
        F.lit("[" + ",".join(f'{{"filter_order":"{o}","step":{s},"own":{own},"earlier":{earlier}}}' for o, s, own, earlier in steps) + "]"),
        "array<struct<filter_order:string,step:int,own:int,earlier:int>>",
    )
    table = (
        counts.groupBy("part")
        .agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("_masks"))
        .select("part", "_masks", F.explode(every_step).alias("_step"))
        .select("part", "_masks", "_step.*")
    )

    def total(of: str, where) -> Column:
        return F.aggregate(F.filter("_masks", where), F.lit(0).cast("long"), lambda sum_, m: sum_ + m[of])

    fails = lambda m: m["mask"].bitwiseAND(F.col("own")) != 0
    gone = lambda m: m["mask"].bitwiseAND(F.col("earlier")) != 0
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    orders = len(steps) // len(FILTERS)
    share = lambda m: m["docs"] * F.floor(F.lit(orders) / F.bit_count(m["mask"]))
    return table.select(
        "part",
        "filter_order",
        "step",
        total("docs", lambda m: ~gone(m) & ~fails(m)).alias("kept"),
        total("docs", lambda m: ~gone(m) & fails(m)).alias("removed"),
        total("docs", lambda m: gone(m) & fails(m)).alias("redundant"),
        total("docs", lambda m: m["mask"] == F.col("own")).alias("unique_fails"),
        total("good", lambda m: ~gone(m) & fails(m)).alias("good_lost"),
        total("toxic", lambda m: ~gone(m) & fails(m)).alias("toxic_lost"),
        F.aggregate(F.filter("_masks", fails), F.lit(0).cast("long"), lambda sum_, m: sum_ + share(m)).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """:func:`filter_orders` for whole texts of documents; a table without documents gives no rows.

    Rows that repeat an ID and its text are no copies of each other.  A null ID is never a smaller one.
    """
    return filter_orders(mask_counts(docs, labels, part))
