"""Removal of long strings that occur more than once in a corpus.

Sorting every suffix of a corpus moves far more than its text.  As with a difference cover, it is
enough to order a sample of positions in which any two equal strings meet.  Here the text itself picks
the sample: of all grams in a string of the sought length, the one with the least hash.  Equal strings
pick the same gram at the same distance from their start.

1.  Sampled positions are named by their gram and by the whole neighbourhood in which a string that
    holds the gram can lie.  Where a neighbourhood occurs twice, all of it is repeated.
2.  Of the others, those whose gram occurs elsewhere lie near the ends of repeats.  Their
    neighbourhoods meet by gram; there all strings are ordered by the hash of their full length and
    compared with their neighbours in that order.
3.  A gram with too many neighbourhoods to meet in one task, such as a phrase on every page, is spread:
    its neighbourhoods are cut into parts that are named by the bytes all strings of the part share.
    Parts with a name of their own are done; the strings of the others are named and counted one by one.

Names and order come from 64-bit hashes, so a string can count as repeated by accident with a chance of
about the number of strings over 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwatch.llm.text import stored

#: Bytes of a gram.
GRAM = 32
#: Odd factor of the rolling hash, its inverse modulo 2^64, and a random number for every byte.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
LETTERS = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
#: Neighbourhoods that are compared at once in a task; grams with more are spread over tasks.
NEIGHBOURHOODS = 20_000
#: Neighbouring strings in one part of a spread neighbourhood.
PART = 22


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Hashes:
    """Hashes of all substrings of a text, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * _powers(FACTOR, len(data) + 1)[:-1], out=self.sums[1:])
        self.back = _powers(INVERSE, len(data) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes, by start."""
        return _mix((self.sums[length:] - self.sums[:-length]) * self.back[:-length])


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return choose(values[:-rest], values[rest:]) if rest else values


def sampled_positions(hashes: Hashes, length: int) -> np.ndarray:
    """Starts of the grams that have the least hash in some string of ``length`` bytes."""
    grams = hashes.every(GRAM)
    width = length - GRAM + 1
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate((edge, _slide(grams, width, np.minimum), edge))
    return np.flatnonzero(grams == _slide(least, width, np.maximum))


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _sample(length: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = _bytes(text)
                if len(data) < length:
                    continue
                hashes = Hashes(data)
                at = sampled_positions(hashes, length)
                start, end = np.maximum(0, at + GRAM - length), np.minimum(len(data), at + length)
                around = _mix(hashes.between(start, end) + (at - start).astype(np.uint64))
                found = np.full(len(at), key), at, hashes.between(at, at + GRAM).view(np.int64), around.view(np.int64)
                for column, values in zip(columns, found, strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["key", "at", "gram", "around"])

    return sample


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sampled position with its neighbours in the order of names; drop those whose gram is unique.

    ``whole``: the neighbourhood occurs elsewhere.  ``open``: others with the same gram do not, or may
    not, so its text is needed; of equal neighbourhoods at least one is marked.  The first and the last
    position of a task are always open, as their neighbours in other tasks are not seen.
    """
    names = ["gram", "around"]
    before, waiting = None, None

    def judge(rows: pa.Table, after: pa.Table | None) -> list[pa.RecordBatch]:
        around_it = [t.select(names) for t in (before, rows, after) if t is not None]
        gram, around = (pa.concat_tables(around_it)[n].to_numpy() for n in names)
        same_gram = np.concatenate(([False], gram[1:] == gram[:-1], [False]))
        same = same_gram & np.concatenate(([False], around[1:] == around[:-1], [False]))
        first = 0 if before is None else 1
        previous, following = slice(first, first + len(rows)), slice(first + 1, first + 1 + len(rows))
        whole = same[previous] | same[following]
        other = (same_gram & ~same)[previous] | (same_gram & ~same)[following]
        other[0] |= before is None
        other[-1] |= after is None
        marked = rows.append_column("whole", pa.array(whole)).append_column("open", pa.array(other)).filter(pa.array(whole | other))
        return marked.drop_columns(["around"]).combine_chunks().to_batches(max_chunksize=None)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if waiting is not None:
            yield from judge(waiting, table.slice(0, 1))
            before = waiting.slice(len(waiting) - 1)
        waiting = table if len(table) else waiting
    if waiting is not None:
        yield from judge(waiting, None)


def _fetch(length: int):
    """Text of the neighbourhoods named in ``open``."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["key"].to_pylist(), batch["text"], batch["open"].to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                for place in places:
                    start = max(0, place["at"] + GRAM - length)
                    rows.append((place["gram"], key, start, not place["whole"], data[start : place["at"] + length]))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["gram", "key", "start", "single", "bytes"]
            )

    return fetch


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans among neighbourhoods: orders their strings by hash and compares neighbours."""
    sizes = np.array([len(b) for b in rows["bytes"].to_pylist()])
    ends = np.cumsum(sizes)
    hashes = Hashes(np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)).every(length)
    # Strings that start in one neighbourhood and end in the next are none.
    count = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hashes = hashes[(ends - sizes)[row] + offset]
    start = rows["start"].to_numpy()[row] + offset
    # One string can lie in several neighbourhoods; only different places make a repeat.
    place = _mix(rows["key"].to_numpy()[row].view(np.uint64) + _mix(start.astype(np.uint64)))
    order = np.argsort(hashes)
    groups = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    first, last = (f.reduceat(place[order], groups) for f in (np.minimum, np.maximum))
    repeated = np.zeros(len(row), bool)
    repeated[order] = np.repeat(first != last, np.diff(groups, append=len(row)))
    repeated &= rows["single"].to_numpy()[row]
    # Neighbouring starts of one neighbourhood make one span.
    found = np.flatnonzero(repeated)
    new = np.diff(found, prepend=-2) != 1
    new |= np.diff(row[found], prepend=-1) != 0
    from_, to = found[new], np.append(found[np.flatnonzero(new)[1:] - 1], found[-1:])
    columns = [rows["key"].to_numpy()[row[from_]], start[from_], start[to] + length]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "end"])


def _meet(length: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting else table
            grams = waiting["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) >= NEIGHBOURHOODS else 0
            if cut:
                yield _compare(waiting.slice(0, cut), length)
                waiting = waiting.slice(cut)
        if waiting and len(waiting):
            yield _compare(waiting, length)

    return meet


def _name_parts(length: int, strings: int, part: int):
    """Cut runs of ``strings`` string starts into parts of ``part``, named by the bytes common to their strings."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, found = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for key, text, runs in zip(batch["key"].to_pylist(), batch["text"], batch["runs"].to_pylist(), strict=True):
                data = _bytes(text)
                start = np.unique(np.array(runs)[:, None] + np.arange(0, strings, part))
                start = start[(start + part > 0) & (start + length <= len(data))]
                names.append(Hashes(data).between(start + part - 1, start + length).view(np.int64))
                found.append(start)
                keys.append(np.full(len(start), key, np.int64))
            columns = [np.concatenate(c) for c in (names, [*keys, found[0]], found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "key", "start"])

    return name


def _repeated_parts(docs: DataFrame, runs: DataFrame, length: int, strings: int, part: int) -> DataFrame:
    """``key`` and ``start`` of the parts of ``runs`` whose name occurs more than once."""
    listed = runs.groupBy("key").agg(F.collect_set("start").alias("runs"))
    named = docs.join(listed, "key").mapInArrow(_name_parts(length, strings, part), "name long, key long, start long")
    twice = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return named.join(twice, "name", "left_semi").select("key", "start")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Parts of texts that are covered by repeated strings: ``key``, ``start``, ``end`` in bytes.

    ``docs`` has ``doc_id``, ``text`` and ``key``, which tells rows apart that differ.  Spans may overlap.
    """
    sample = docs.select("key", "text").mapInArrow(_sample(length), "key long, at long, gram long, around long")
    # Ranges split even a gram or a neighbourhood that a third of all documents holds.
    ranges = stored(sample, "positions").repartitionByRange("gram", "around", "key", "at")
    ordered = ranges.sortWithinPartitions("gram", "around")
    marked = stored(ordered.mapInArrow(_mark, "key long, at long, gram long, whole boolean, open boolean"), "repeats")
    unsure = marked.where("open")
    crowded = unsure.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURHOODS).select("gram")
    places = unsure.join(crowded, "gram", "left_anti").groupBy("key").agg(F.collect_list(F.struct("at", "gram", "whole")).alias("open"))
    # All columns of the documents pass, so that this join and the last one share one shuffle of the texts.
    texts = docs.join(places, "key").mapInArrow(
        _fetch(length), "gram long, key long, start long, single boolean, bytes binary"
    )
    near_ends = texts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_meet(length), "key long, start long, end long")
    inside = marked.where("whole").select(
        "key", F.greatest(F.lit(0), F.col("at") + GRAM - length).alias("start"), (F.col("at") + length).alias("end")
    )
    runs = unsure.join(crowded, "gram", "left_semi").select("key", (F.col("at") + GRAM - length).alias("start"))
    parts = _repeated_parts(docs, runs, length, length - GRAM + 1, PART)
    spread = _repeated_parts(docs, parts, length, PART, 1).withColumn("end", F.col("start") + length)
    return inside.unionByName(near_ends).unionByName(spread)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, places in zip(batch["text"], batch["spans"], strict=True):
            data = _bytes(text)
            steps = np.zeros(len(data) + 1, np.int64)
            for place in places.as_py() or ():
                steps[place["start"]] += 1
                steps[min(place["end"], len(data))] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone, prepend=False) & gone).sum()))
        columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of a text that lies in a string of ``length`` bytes found at another place.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes
    that stay, which can cut a character.  All places count, in the same text too, and all are judged
    on the input.  Strings do not cross texts.  A null text is empty.  Repeated rows are texts of their own.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(keyed, length)
    listed = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.join(listed, "key", "left").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
