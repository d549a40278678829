"""Shards, ranked search and the audit of filters, on small made-up rows with null, empty and repeated texts."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark import cloudpickle

from clipwatch.llm import filters, search, shards
from tests.llm import brute

# Changed limits reach the tasks too.
for module in (filters, search, shards):
    cloudpickle.register_pickle_by_value(module)

WORDS = "red green blue Über naïve CAT dog's 10.5 a_b x# & the the of Of and no1".split()
SCHEMA = "doc_id long, text string, lang string, size long, mask string, rank int, query string, terms string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    texts = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 240))) for _ in range(60)]
    texts += [" ".join(f"w{draw.randrange(4000)}" for _ in range(150)) for _ in range(60)]
    texts += [None, "", " \n", "!?", "x" * 3000, "LOUD " * 120, "the " * 5000, *texts[:9], *[texts[70]] * 150]
    ids = list(range(7, 7 + len(texts)))
    draw.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def docs(spark, rows):
    more = [(i, t, (None, "", "en", "de")[i % 4], 1, "m", 2, "q", "t") for i, t in rows]
    return spark.createDataFrame(more, SCHEMA).repartition(7).cache()


def test_shards_are_of_equal_size(docs, rows):
    placed = shards.shard_documents(docs).collect()
    texts = dict(rows)
    size = {i: len((t or "").encode()) + 1 for i, t in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in placed} == {i: (size[i], crc32((texts[i] or "").encode())) for i in texts}
    slots, filled, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        filled[r.shard] += r["size"]
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    fair = sum(size.values()) / 8
    # A shard can miss its share by half of the largest document at both ends.
    assert set(filled) == set(range(8)) and all(abs(f - fair) <= max(size.values()) for f in filled.values())
    often = [t for t, n in Counter(t or "" for _, t in rows).items() if n > 100]
    assert all(len(found) == 1 for t, found in homes.items() if t not in often)
    assert sorted(placed) == sorted(shards.shard_documents(docs.repartition(3)).collect())


def test_full_ranges_are_divided(docs, monkeypatch):
    monkeypatch.setattr(shards, "RANGE_ROWS", 5)
    slots = defaultdict(list)
    for r in shards.shard_documents(docs, 3).collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 3 and all(sorted(own) == list(range(len(own))) for own in slots.values())


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BITS": 1 << 12, "LOOKUP_TERMS": 5, "SENT_TERMS": 60, "COUNTED_TERMS": 3}])
def test_best_documents(spark, docs, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    items = [(1, "the cat of Über"), (2, rows[70][1]), (3, None), (4, "unknown"), (5, "no1 no1 10"), (6, rows[3][1]), (7, "w1 w2 w3 w4 w5 w6")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = search.rank_documents(docs, queries).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(brute.best_documents(rows, items))


def test_bounds_are_never_too_low(docs, rows):
    """Also where signatures hold far more entries than bits."""
    index = search.build_index(docs).where("slices is not null").first()
    collection = search.Collection(100, 20_000)
    query = search.Query(0, 1, [{"term": t, "weight": 100 + n} for n, t in enumerate(["the", "red", "w1", "cat", "of"])])
    slices = np.frombuffer(index.slices, np.uint8).reshape(index.width, -1)
    bounds = search.score_bounds(slices, np.array(index.sizes), [query], collection)[0]
    texts = dict(rows)
    for doc_id, size, bound in zip(index.ids, index.sizes, bounds):
        times = Counter(search.terms_of((texts[doc_id] or "").encode()))
        length = collection.length(size)
        assert bound >= sum(w * search.saturated(times[t], length) for t, w in query.weights.items() if times[t])


@pytest.mark.parametrize("most_counters", [filters.MOST_COUNTERS, filters.PIECE])
def test_filter_orders(spark, docs, rows, monkeypatch, most_counters):
    monkeypatch.setattr(filters, "MOST_COUNTERS", most_counters)
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _ in rows[::2]] + [(rows[0][0], None, None), (-1, 1, 1)]
    found = filters.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    names = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    expected = brute.filter_orders([(i, t, (None, "", "en", "de")[i % 4]) for i, t in rows], labels)
    assert {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in found} == expected
    assert len(found) == len(expected) == 3 * 120 * 5


def test_only_possible_repeats_are_grouped(docs, rows):
    marked = filters.mark_possible_repeats(filters.judge_documents(docs)).collect()
    often = Counter(t or "" for _, t in rows)
    texts = dict(rows)
    assert all(r.may_repeat for r in marked if often[texts[r.doc_id] or ""] > 1)
    assert sum(r.may_repeat for r in marked if often[texts[r.doc_id] or ""] == 1) < 5


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [shards.shard_documents(none), search.rank_documents(none, items), search.rank_documents(docs, items.limit(0)), filters.audit_filters(none, labels)]
    assert [r.count() for r in results] == [0] * 4
