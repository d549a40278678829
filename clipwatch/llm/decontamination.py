"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of consecutive normalised words.  A set of the windows' hashes, one bit
for each, travels to every task, where the windows of each document are looked up as the text is read; only
windows found in the set leave the scan, and a join on their words confirms them.  A set too large for the tasks
goes out in blocks, one after the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.llm.text import LOWER, ROW_KEY, UPPER, indices, with_row_keys
from clipwatch.session import reliable_checkpoint

#: A word is a run of ASCII letters or digits and any characters beyond ASCII.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bits of the hash set for each window, and windows in the block of it that is sent to every task.
BITS, BLOCK_WINDOWS = 16, 4_000_000


def normal_words(text: Column) -> Column:
    """Words after lower-casing A to Z; an empty array for null."""
    lowered = F.translate(text, UPPER, LOWER)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(ITEM_WORD), F.lit(0)), F.array().cast("array<string>"))


def _window(words: Column, start: Column, length: Column | int) -> Column:
    return F.slice(words, start + 1, F.lit(length) if isinstance(length, int) else length)


def item_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Distinct windows with the items that hold them: ``window``, ``window_words``, ``item_ids``.

    An item of fewer than ``length`` words is one window of all its words; one without words has none.
    """
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("_words"))
    size = F.least(F.size("_words"), F.lit(length))
    starts = F.when(size > 0, indices(F.size("_words") - size + 1))
    return (
        words.withColumn("_start", F.explode(starts))
        .select("item_id", size.alias("window_words"), F.array_join(_window(F.col("_words"), F.col("_start"), size), " ").alias("window"))
        .groupBy("window", "window_words")
        .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("item_ids"))
    )


def hash_set(windows: DataFrame) -> DataFrame:
    """The hashes of ``windows`` as bits, one row per block: ``block``, ``bits`` (an array of longs).

    A block has a bit for every hash modulo its size, set if a window has that hash.  Blocks share the windows
    among them, up to ``BLOCK_WINDOWS`` each, so a block has at most 8 MB.
    """
    spark = windows.sparkSession
    count = windows.count()
    blocks = max(1, -(-count // BLOCK_WINDOWS))
    size = 1 << max(6, (BITS * count // blocks).bit_length())
    code = F.xxhash64(F.split("window", " "))
    place = code.bitwiseAND(F.lit(size - 1))
    filled = (
        windows.select(F.pmod(F.hash("window"), F.lit(blocks)).alias("block"), place.alias("_place"))
        .select("block", F.shiftright("_place", 6).alias("id"), F.expr("shiftleft(1L, int(_place & 63))").alias("_bit"))
        .groupBy("block", "id")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    longs = spark.range(size // 64).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    whole = longs.join(filled, ["block", "id"], "left").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("_bits", F.lit(0).cast("long")).alias("bits")))).alias("_longs")
    )
    return reliable_checkpoint(whole.select("block", F.col("_longs.bits").alias("bits")))


def _in_set(code: Column) -> Column:
    """Whether the hash ``code`` has its bit in column ``bits``."""
    place = code.bitwiseAND(F.size("bits").cast("long") * 64 - 1)
    return F.getbit(F.get("bits", F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1


def scan_windows(docs: DataFrame, windows: DataFrame) -> list[DataFrame]:
    """Windows of the documents that may be in ``windows``, one table per block of :func:`hash_set`.

    Each has ``doc_id`` and ``n_words`` of every document, and ``found``: possible windows with ``start``
    (word number), ``window_words`` and ``window``.
    """
    lengths = [r[0] for r in windows.select("window_words").distinct().collect()]
    words = docs.select("doc_id", normal_words(F.col("text")).alias("_words"))

    def codes(length: int) -> Column:
        starts = indices(F.size("_words") - length + 1)
        return F.transform(starts, lambda i: F.xxhash64(_window(F.col("_words"), i, length))).alias(f"_codes_{length}")

    def candidates(length: int) -> Column:
        starts = F.filter(indices(F.size(f"_codes_{length}")), lambda i: _in_set(F.get(f"_codes_{length}", i)))
        text = lambda i: F.array_join(_window(F.col("_words"), i, length), " ")
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("window_words"), text(i).alias("window")))

    none = F.array().cast("array<struct<start:int,window_words:int,window:string>>")
    found = F.flatten(F.array(*map(candidates, sorted(lengths)))) if lengths else none
    # The join with the set keeps the hashes from being computed again for every use.
    words = words.select("*", *map(codes, lengths))
    hashes = hash_set(windows)
    scans = []
    for block in range(hashes.count()):
        bits = F.broadcast(hashes.where(F.col("block") == block))
        held = words.withColumn("block", F.lit(block)).join(bits, "block")
        scans.append(reliable_checkpoint(held.select("doc_id", F.size("_words").cast("long").alias("n_words"), found.alias("found"))))
    return scans


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``item_ids`` (items with occurring windows, sorted as strings).  Null and empty texts have no
    words.  Rows that repeat a ``doc_id`` each get the hits of all of them.
    """
    windows = reliable_checkpoint(item_windows(benchmark, length))
    scans = scan_windows(docs, windows)
    inside = F.transform("_spans", lambda s: F.sequence(s.start, s.start + s.window_words - 1))
    hits = (
        reduce(DataFrame.union, scans)
        .select(F.col("doc_id").alias("_doc"), F.explode("found").alias("_found"))
        .select("_doc", "_found.*")
        .join(windows, ["window", "window_words"])
        .groupBy("_doc")
        .agg(
            F.collect_set(F.struct("start", "window_words")).alias("_spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
        .select("_doc", F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"), "item_ids")
    )
    return scans[0].join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    Every row is judged by its own text, also where IDs are null or repeated.
    """
    keyed = with_row_keys(docs)
    by_row = keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")
    hit = contamination(by_row, benchmark, length).where("n_hit > 0").select(F.col("doc_id").alias("_hit"))
    kept = keyed.join(hit, F.col(ROW_KEY) == F.col("_hit"), "left_anti")
    return kept if ROW_KEY in docs.columns else kept.drop(ROW_KEY)
