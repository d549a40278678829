"""Ranked lexical search of all documents for a table of queries, with bit-sliced Bloom signatures.

Every document gets a Bloom filter of its terms, and of how often they occur.  The filters of a block of
documents are stored bit by bit: a slice holds one bit of all of them, so a few slices combined say which
documents may hold a term.  Slices summed with the terms' weights bound every document's score from above.
The documents with the highest bounds are scored exactly first.  Their scores show which other bounds are too
low to matter, and all remaining documents are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.llm.text import stored
from clipwatch.session import reliable_checkpoint

#: Letters and digits stay, A to Z in lower case, and so do all bytes beyond ASCII; anything else parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bits of a signature for each entry, and slices that an entry sets; fewest bits of a signature.
BITS, SLICES, LEAST_BITS = 24, 7, 256
#: Occurrences from which a term has an entry at level 0, 1, 2, ...
LEVELS = np.array([1, 2, 3, 4, 5, 6, 7, 8, *(n << b for b in range(2, 60) for n in (3, 4))])
#: Bits in a block of signatures, about.
BLOCK_BITS = 1 << 24
#: Different terms whose documents one task counts before it passes the counts on.
COUNTED_TERMS = 200_000
#: Query terms that a task looks up at a time, and that are sent to the tasks at once.
LOOKUP_TERMS, SENT_TERMS = 8_192, 1_000_000
#: Stands for a null document ID; it is lower than any other.
NO_ID = -(2**63)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)

INDEX = pa.schema(
    [("width", pa.int32()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("slices", pa.binary()),
     ("terms", pa.list_(pa.string())), ("term_docs", pa.list_(pa.int64()))]
)
INDEX_COLUMNS = "width int, ids array<long>, sizes array<long>, slices binary, terms array<string>, term_docs array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


def _positions(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The slices of entries, a row for each of ``SLICES``; an entry is a term's hash and a level."""
    found = []
    for n in range(SLICES):
        x = hashes + (np.atleast_1d(level).astype(np.uint64) * np.uint64(SLICES) + np.uint64(n + 1)) * GOLDEN
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        found.append(((x ^ (x >> np.uint64(31))) % np.uint64(width)).astype(np.int64))
    return np.array(found)


def _hashes(terms: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)


class Block:
    """Documents whose signatures have one width."""

    def __init__(self, width: int):
        self.width = width
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.hashes: list[np.ndarray] = []
        self.levels: list[np.ndarray] = []

    def add(self, doc_id: int, size: int, hashes: np.ndarray, levels: np.ndarray) -> None:
        for column, value in ((self.ids, doc_id), (self.sizes, size), (self.hashes, hashes), (self.levels, levels)):
            column.append(value)

    def row(self) -> dict:
        doc = np.repeat(np.arange(len(self.ids)), [len(h) for h in self.hashes])
        bits = np.zeros((self.width, -(-len(self.ids) // 8) * 8), bool)
        for places in _positions(np.concatenate(self.hashes), np.concatenate(self.levels), self.width):
            bits[places, doc] = True
        return {"width": self.width, "ids": self.ids, "sizes": self.sizes, "slices": np.packbits(bits, axis=1).tobytes()}


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures in blocks, and in rows of their own the number of documents with each term."""
    blocks: dict[int, Block] = {}
    term_docs: Counter[bytes] = Counter()

    def counted() -> dict:
        return {"terms": [t.decode() for t in term_docs], "term_docs": list(term_docs.values())}

    def batch_of(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row], schema=INDEX)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            own = terms_of(text.as_py())
            if not own:
                continue
            times = Counter(own)
            term_docs.update(times.keys())
            # A term has entries from level 0 up to its own.
            entries = np.searchsorted(LEVELS, np.fromiter(times.values(), np.int64), "right")
            levels = np.arange(entries.sum()) - np.repeat(np.cumsum(entries) - entries, entries)
            width = max(LEAST_BITS, 1 << int(BITS * len(levels)).bit_length())
            block = blocks.setdefault(width, Block(width))
            block.add(doc_id, len(own), np.repeat(_hashes(times), entries), levels)
            if len(block.ids) * width >= BLOCK_BITS:
                yield batch_of(blocks.pop(width).row())
            if len(term_docs) >= COUNTED_TERMS:
                yield batch_of(counted())
                term_docs.clear()
    for block in blocks.values():
        yield batch_of(block.row())
    if term_docs:
        yield batch_of(counted())


def build_index(docs: DataFrame) -> DataFrame:
    """The written index of ``docs`` (``doc_id``, ``text``); documents without terms are not in it."""
    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return stored(plain.mapInArrow(_sign, INDEX_COLUMNS), "signatures")


class Collection:
    """Number of documents with terms, and of all their terms."""

    def __init__(self, docs: int, terms: int):
        self.docs, self.terms = docs, terms

    def length(self, size):
        """How long a document of ``size`` terms is: 100 for the average, one part in four of it fixed."""
        return 25 + 75 * size * self.docs // self.terms


def saturated(times, length):
    """What a term found ``times`` times adds for each unit of its weight; it nears a million."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def weighted_queries(queries: DataFrame, index: DataFrame, collection: Collection) -> DataFrame:
    """``item_id`` and ``terms``, each with its weight times its occurrences, for every different query.

    A term in few documents weighs more; terms in no document are left out.
    """
    numbered = reliable_checkpoint(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(q, t.decode(), n) for q, text in zip(batch["query"].to_pylist(), batch["text"]) for t, n in Counter(terms_of(text.as_py())).items()]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.int64()))], ["query", "term", "times"])

    terms = reliable_checkpoint(numbered.select("query", F.col("text").cast("binary").alias("text")).mapInArrow(split, "query long, term string, times long"))
    counted = index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "term_docs")).alias("_t")).select("_t.*")
    term_docs = (
        counted.join(terms.select(F.col("term").alias("terms")).distinct(), "terms").groupBy(F.col("terms").alias("term")).agg(F.sum("term_docs").alias("docs"))
    )
    weight = F.floor(1000 * F.log(F.lit(2.0 * collection.docs + 2) / (2 * F.col("docs") + 1)))
    weighted = terms.join(term_docs, "term").groupBy("query").agg(F.collect_list(F.struct("term", (weight * F.col("times")).alias("weight"))).alias("terms"))
    return numbered.join(weighted, "query").select("item_id", "terms")


class Query:
    def __init__(self, number: int, item_id, terms: list):
        self.number, self.item_id = number, item_id
        self.weights = {t["term"].encode(): t["weight"] for t in terms}


def _groups(queries: Iterable[Query], terms: int) -> Iterator[list[Query]]:
    """Consecutive queries with about ``terms`` terms together."""
    group, size = [], 0
    for query in queries:
        if group and size + len(query.weights) > terms:
            yield group
            group, size = [], 0
        group.append(query)
        size += len(query.weights)
    if group:
        yield group


def score_bounds(slices: np.ndarray, sizes: np.ndarray, queries: list[Query], collection: Collection) -> np.ndarray:
    """An upper bound of the score of every document of a block (columns) for every query (rows)."""
    terms = {t: n for n, t in enumerate(dict.fromkeys(t for q in queries for t in q.weights))}
    hashes = _hashes(terms)
    rows = [np.array([terms[t] for t in q.weights]) for q in queries]
    weights = [np.array(list(q.weights.values()), float) for q in queries]
    length = collection.length(sizes)
    bounds = np.zeros((len(queries), len(sizes)), np.int64)
    left, level, below = np.arange(len(terms)), 0, 0
    present = np.full((len(terms), slices.shape[1]), 255, np.uint8)
    while len(left):
        for places in _positions(hashes[left], level, len(slices)):
            present[left] &= slices[places]
        # A term occurs fewer times than the next level asks for, or it has an entry there too.
        value = saturated(np.minimum(sizes, LEVELS[level + 1] - 1), length)
        found = np.unpackbits(present[left], axis=1, count=len(sizes))
        at = np.full(len(terms), -1)
        at[left] = np.arange(len(left))
        for n, (own, weight) in enumerate(zip(rows, weights)):
            here = at[own]
            if (here >= 0).any():
                bounds[n] += (weight[here >= 0] @ found[here[here >= 0]].astype(float)).astype(np.int64) * (value - below)
        below, level = value, level + 1
        left = left[present[left].any(axis=1)] if LEVELS[level] <= sizes.max() else left[:0]
    return bounds


def _candidates(index: DataFrame, queries: list[Query], collection: Collection, floors: dict[int, tuple[int, int]] | None, top: int) -> DataFrame:
    """``query``, ``doc_id`` and ``bound`` of documents that may be among the best.

    ``floors`` has a score and an ID for each query; a document with a lower bound, or the same and a higher
    ID, is provably not among the best.  Without ``floors``, the ``top`` highest bounds of each block.
    """
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, sizes, data in zip(*(batch[c] for c in ("width", "ids", "sizes", "slices"))):
                ids, sizes = (np.array(c.values) for c in (ids, sizes))
                slices = np.frombuffer(data.as_py(), np.uint8).reshape(width.as_py(), -1)
                for group in _groups(sent.value, LOOKUP_TERMS):
                    for query, bounds in zip(group, score_bounds(slices, sizes, group, collection)):
                        if floors is None:
                            best = np.lexsort((ids, -bounds))[:top]
                            best = best[bounds[best] > 0]
                        else:
                            score, last = floors.get(query.number, (1, 2**63 - 1))
                            best = np.flatnonzero((bounds > score) | ((bounds == score) & (ids <= last)))
                        columns = np.full(len(best), query.number), ids[best], bounds[best]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "bound"])

    blocks = index.where("slices is not null").select("width", "ids", "sizes", "slices")
    return blocks.mapInArrow(search, "query long, doc_id long, bound long")


def _best(rows: DataFrame, by: str, top: int) -> DataFrame:
    """The ``top`` rows of each query with the highest ``by``, then the smallest ID, numbered from 1."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _exact_scores(docs: DataFrame, candidates: DataFrame, queries: list[Query], collection: Collection) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the candidates, from their whole texts."""
    sent = docs.sparkSession.sparkContext.broadcast({q.number: q.weights for q in queries})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["queries"].to_pylist()):
                times = Counter(terms_of(text.as_py()))
                length = collection.length(times.total())
                for number in wanted:
                    own = ((weight, times[t]) for t, weight in sent.value[number].items() if t in times)
                    found.append((number, doc_id, sum(w * saturated(n, length) for w, n in own)))
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    # Written first, so that its size is known when the join is planned.
    wanted = stored(candidates.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("query").alias("queries")), "candidates")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(wanted, F.col("doc_id") == F.col("_doc")).drop("_doc")
    return joined.mapInArrow(score, "query long, doc_id long, score long").where("score > 0")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents for every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  A score adds up, over the
    query's terms with repeats, the term's weight times a share that grows with its occurrences and shrinks with
    the document's length.  Documents without any of the terms are not ranked; of equal scores the smaller ID
    comes first, a null ID before all.  Null texts have no terms.  Queries that are equal in ID and text are
    one; a repeated document is ranked as often as it occurs.
    """
    spark = docs.sparkSession
    index = build_index(docs)
    signed = index.where("slices is not null")
    docs_in, terms_in = signed.agg(
        F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s)), F.lit(0))
    ).first()
    id_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    if not docs_in:
        return result
    collection = Collection(docs_in, terms_in)
    rows = weighted_queries(queries, index, collection).toLocalIterator()
    for group in _groups((Query(n, r["item_id"], r["terms"]) for n, r in enumerate(rows)), SENT_TERMS):
        first = _best(_candidates(index, group, collection, None, top), "bound", top)
        last = _best(_exact_scores(docs, first, group, collection), "score", top).where(F.col("rank") == top)
        floors = {r["query"]: (r["score"], r["doc_id"]) for r in last.collect()}
        found = _best(_exact_scores(docs, _candidates(index, group, collection, floors, top), group, collection), "score", top)
        names = spark.createDataFrame([(q.number, q.item_id) for q in group], f"query long, item_id {id_type}")
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        result = result.union(found.join(names, "query").select("item_id", F.col("rank").cast("int"), doc_id, "score"))
    return result
