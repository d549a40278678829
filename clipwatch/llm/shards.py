"""Division of a corpus into shards of nearly equal size, by sampled splitters.

Documents are ordered by a hash of their text, so copies are neighbours.  A sample in which each
document is drawn in proportion to its size gives splitters that cut the order into ranges of about equal
size.  A text that is itself a splitter has a range of its own, as it may be one that very many documents
share.  Ranges that turn out too full are subdivided.  Ranges in order then fill one shard after the other.

Only hashes, sizes and IDs are shuffled, never texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.session import reliable_checkpoint

#: Ranges that a shard consists of, about, and draws for each of them.
RANGES, DRAWS = 64, 16
#: Documents in a range at most, about, so that one task can number them.
RANGE_ROWS = 1_000_000


def document_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text in UTF-8, and one more), ``text_crc32`` and ``text_hash``.

    A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def sampled_splitters(sized: DataFrame, ranges: int, draws: int = DRAWS) -> np.ndarray:
    """Distinct text hashes, in order, that cut the documents into about ``ranges`` ranges of equal size.

    A document is drawn ``size`` / (all sizes) * ``ranges`` * ``draws`` times, with the fraction left to a
    hash of its ID and text; so the sample has that many draws, whatever the number of documents, and
    reruns draw alike.
    """
    everything = sized.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    luck = F.pmod(F.xxhash64(F.lit("draw"), "doc_id", "text_hash"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(F.col("size") * F.lit(ranges * draws / everything) + luck)
    sample = sized.select("text_hash", times.alias("times")).where("times > 0").toPandas().sort_values("text_hash")
    drawn = np.repeat(sample["text_hash"].to_numpy(np.int64), sample["times"].to_numpy(np.int64))
    return np.unique(drawn[draws::draws])


def _range_of(text_hash: Column, splitters: np.ndarray) -> Column:
    """Even numbers for the ranges between splitters, odd ones for texts that are splitters."""

    def number(hashes: pd.Series) -> pd.Series:
        values = hashes.to_numpy()
        return pd.Series(np.searchsorted(splitters, values, "left") + np.searchsorted(splitters, values, "right"))

    return F.pandas_udf(number, "long")(text_hash)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes are nearly equal.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, the document's place in its
    shard, from 0 without gaps.  A shard's size is off by about a range (1/``RANGES`` of a shard) or its
    largest document.  Copies of a text are in one shard, unless they are too many for one range.
    Null IDs and repeated rows are documents like others; an empty table gives no rows.
    """
    sized = reliable_checkpoint(document_bytes(docs))
    ranges = shards * RANGES
    ranged = sized.withColumn("_range", _range_of(F.col("text_hash"), sampled_splitters(sized, ranges)))
    counts = reliable_checkpoint(ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")))
    fair = counts.agg(F.sum("_bytes")).first()[0] or 1
    parts = F.ceil(F.greatest(F.col("_bytes") * F.lit(ranges / fair / 2), F.col("_rows") / RANGE_ROWS))
    full = counts.where(parts > 1).select("_range", parts.alias("_parts"))
    # Copies of one text are dealt by ID; in other ranges copies stay together.
    dealt = F.when(F.col("_range") % 2 == 1, F.xxhash64("doc_id")).otherwise(F.xxhash64("text_hash"))
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(dealt, F.col("_parts")))
    divided = reliable_checkpoint(ranged.join(full, "_range", "left").withColumn("_part", part).drop("_parts"))

    # One row per part of a range: a fixed number, and one more for every million documents.
    in_order = Window.orderBy("_range", "_part")
    filled = divided.groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    middle = F.sum("_bytes").over(in_order) - F.col("_bytes") / 2
    shard = F.least(F.floor(middle * F.lit(shards / fair)), F.lit(shards - 1)).cast("int")
    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    places = filled.withColumn("shard", shard).select(
        "_range", "_part", "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    own = Window.partitionBy("_range", "_part").orderBy("text_hash", "doc_id", "size", "text_crc32")
    return (
        divided.withColumn("_place", F.row_number().over(own) - 1)
        .join(places, ["_range", "_part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_place")).alias("slot"))
    )
