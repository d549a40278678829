"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``n`` belongs to the source whose share of the unit interval
holds the ``n``-th van der Corput point, so every stretch of the mix, long or short, has each source
close to its share.  The documents of a source are shuffled and laid end to end; that line of words
is cut into blocks of equal length, and the ``r``-th slot of the source takes its ``r``-th block.
A source that must give more words than it has starts again from its first document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.llm.text import WORD, running_start
from clipwatch.session import reliable_checkpoint

#: Buckets over which the running sums of one source are spread.
SUM_BUCKETS = 1024
#: Slots that one row of the schedule generates.
SLOT_CHUNK = 65536


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words that each source owes to the mix: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, get ``weights`` in turn and divide ``share`` times all
    words among them.  No target exceeds ``most`` times its source's size; what is above goes to the
    other sources by weight until none is above.

    Filling by weight reaches the sources' limits in the order of size over weight.  Had the sources
    before one in that order reached theirs, the rest would share what is left at a common level per
    unit of weight; the true level is the highest of these.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), F.col("_turn")))
    )
    filling = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(
        F.sum("source_size").over(before), F.lit(0)
    )
    return (
        sources.withColumn("_level", left / F.sum("_weight").over(rest))
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(most * F.col("source_size"), F.col("_level") * F.col("_weight")).cast("double").alias("target"),
        )
    )


def _source_slots(targets: DataFrame, bits: int) -> DataFrame:
    """Add each source's range of van der Corput points and the length of its blocks.

    The points of the first 2^bits slots are the multiples of 2^-bits, so a source owns a run of
    consecutive multiples.  A source too small for a point of its own gets one all the same.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    all_words = F.sum("target").over(Window.partitionBy())
    upper = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / all_words
    return (
        targets.where("target > 0")
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("_upper", F.ceil(upper * 2**bits).cast("long"))
        .withColumn("first_point", F.lag("_upper", 1, 0).over(order))
        .withColumn("slots", F.greatest(F.lit(1), F.col("_upper") - F.col("first_point")))
        .withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("words") / F.col("slots"))))
        .drop("_upper")
    )


def _schedule(sources: DataFrame, bits: int) -> DataFrame:
    """``source``, ``slot`` and ``rank``, the slot's place among those of its source."""
    last = F.col("first_point") + F.col("slots") - 1
    chunks = sources.select(
        "source", last.alias("_last"), F.explode(F.sequence("first_point", last, F.lit(SLOT_CHUNK))).alias("_from")
    ).repartition("_from")
    points = chunks.select(
        "source", F.explode(F.sequence("_from", F.least("_last", F.col("_from") + SLOT_CHUNK - 1))).alias("_point")
    )
    reversed_bits = F.reverse(F.lpad(F.bin("_point"), max(bits, 1), "0"))
    slots = points.select("source", F.conv(reversed_bits, 2, 10).cast("long").alias("slot"), F.lit(1).alias("_one"))
    bucket = F.shiftright("slot", max(0, bits - int(math.log2(SUM_BUCKETS))))
    return running_start(slots, "source", bucket, [F.col("slot")], "_one", "rank").drop("_one")


def mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``source``, ``doc_id``, ``first_word``, ``n_words``.

    ``sizes`` and ``targets`` are as returned by :func:`document_sizes` and :func:`source_targets`.
    Reading the pieces by slot, then ``source``, ``copy`` and ``first_word`` gives the mix; ``copy``
    is 1 for words that their source gives a second time.  Each source gives exactly its rounded
    target.  ``block_words`` is the approximate length of a block.  The shuffle depends on ``seed``
    and ``doc_id`` alone, so reruns agree.  Documents without words take no part; an empty table
    gives an empty mix.  Rows that repeat a ``doc_id`` are separate documents.
    """
    wanted = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    bits = max(0, math.ceil(math.log2(max(1.0, wanted / block_words))))
    sources = _source_slots(targets, bits)

    place: Column = F.xxhash64(F.lit(seed), "doc_id")
    placed = running_start(
        sizes.where("size > 0").withColumn("_place", place),
        "source",
        F.pmod("_place", F.lit(SUM_BUCKETS)),
        [F.col("_place"), F.col("doc_id"), F.col("size")],
        "size",
        "_start",
    )
    owed = sources.select(F.col("source").alias("_source"), "source_size", "words", "block")
    copies = (
        placed.join(owed, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copy", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_from", F.col("_start") + F.col("copy") * F.col("source_size"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("words")))
        .where("_from < _to")
    )
    pieces = (
        copies.withColumn("_rank", F.explode(F.expr("sequence(_from div block, (_to - 1) div block)")))
        .withColumn("_first", F.greatest("_from", F.col("_rank") * F.col("block")))
        .withColumn("n_words", F.least("_to", (F.col("_rank") + 1) * F.col("block")) - F.col("_first"))
        .select(
            F.col("_source"), "_rank", "doc_id", "copy", (F.col("_first") - F.col("_from")).alias("first_word"), "n_words"
        )
    )
    slots = _schedule(sources, bits)
    return slots.join(
        pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank"))
    ).select("slot", "source", "doc_id", "copy", "first_word", "n_words")


def words_taken(docs: DataFrame) -> DataFrame:
    """What the mix takes from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``, the words
    taken with repeats counted, at most twice the size.  Rows that repeat a ``doc_id`` share its total.
    """
    sizes = reliable_checkpoint(document_sizes(docs))
    targets = reliable_checkpoint(source_targets(sizes))
    taken = mix(sizes, targets).groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("n_words").alias("taken"))
    per_source = targets.withColumnRenamed("source", "_source")
    return (
        sizes.join(per_source, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
