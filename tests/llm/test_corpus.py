"""Corpus jobs on small made-up rows, held against plain versions; the rows include null and empty texts,
copies, ties and columns whose names clash with those of the jobs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipwatch.llm import chat, decontamination, lines, mixing, pages, pii, quality, repeats, simhash, toxicity
from tests.llm import brute

#: Made-up words, symbols and personal data.
PARTS = (
    "the cat sat on a mat Über naïve # $5 | <b> ÉTÉ Same same a.b@mail.example x@y..z q@w.e_r@t.io 10.0.0.1 1.2.3.4.5 256.1.1.1 "
    "4111 1111 1111 1111 4111-1111-1111-1112 +1 (017) 555-7713 +123 12345678901234567890 0000000000000000 \t \n \n \x0b . !"
).split(" ")
EXTRA = "lang string, source string, n_words long, key string, start long, size long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    long = [" ".join(draw.choices(PARTS, k=draw.randrange(1, 300))) for _ in range(40)]
    shared = "A line that many documents share, long enough"
    texts = [None, "", " \n ", "one", "two words", "a a a a a a", "x" * 500, "ab" * 300, *long]
    texts += [t + "\n" + shared + "\n" + long[7] for t in long[:6]] + [f"  {shared.upper()} \nend {n}" for n in range(4)]
    texts += [long[3], long[3], long[3] + " changed", long[4][5:]]
    return list(enumerate(texts, start=10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    more = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "k", 2, 3) for i, t in rows]
    return spark.createDataFrame(more, f"doc_id long, text string, {EXTRA}").repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(docs, rows):
    found = by_id(quality.text_measures(docs))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(found[i][n] for n in names) for i, _ in rows} == {i: brute.quality_counts(t) for i, t in rows}


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(k, n) for n in (1, 7, 300, 2000) for k in range(0, int(n * 0.04) + 1, 3)]
    tail = quality.binomial_tail(F.col("k").cast("double"), F.col("n").cast("double"), 0.04)
    for r in spark.createDataFrame(cases, "k long, n long").select("k", "n", tail.alias("p")).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.04**i * 0.96 ** (r.n - i) for i in range(r.k + 1)), rel=1e-6)


def test_cutoffs_reject_few_good_documents(spark):
    """A third of the documents is bad: every word has a symbol."""
    texts = [(i, ("word# " if i % 3 == 0 else "word ") + f"w{i} " * 60, "en") for i in range(9000)]
    symbols = spark.createDataFrame([(i, t.replace(" ", "# ") if i % 3 == 0 else t, s) for i, t, s in texts], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(9000)], "doc_id long, quality int")
    measures = quality.text_measures(symbols).withColumn("n_repeat_words", F.lit(0))
    cut = {r["rule"]: r["cutoff"] for r in quality.certified_cutoffs(measures, labels).collect()}
    assert 0 < cut["symbol_rate"] <= 0.1
    assert not quality.certified_cutoffs(measures, labels.limit(5)).collect()


def test_benchmark_passages(spark, docs, rows):
    items = [(1, "the cat sat on a mat"), (2, rows[12][1]), (3, None), (4, "!"), (5, rows[12][1]), (10, "Two WORDS")]
    found = by_id(decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in found.items()} == {i: brute.benchmark_hits(t, items) for i, t in rows}
    kept = decontamination.remove_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in rows if not brute.benchmark_hits(t, items)[1]}


def test_hash_set_in_blocks_gives_the_same_hits(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 60)
    items = [(1, "the cat sat on a mat"), (2, rows[12][1]), (3, rows[13][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.hash_set(decontamination.item_windows(table)).count() > 2
    found = by_id(decontamination.contamination(docs, table))
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in found.items()} == {i: brute.benchmark_hits(t, items) for i, t in rows}


def test_personal_data(docs, rows):
    found = by_id(pii.find_personal_data(docs))
    assert {i: [(s.kind, s.start, s.end) for s in found[i].base] for i, _ in rows} == {i: brute.personal_data(t) for i, t in rows}


def test_more_personal_data(spark):
    """The account number is the usual made-up example; the last text names no card."""
    texts = ["my IBAN is GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "card 378282246310005", "serial 378282246310005"]
    found = by_id(pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[s.kind for s in found[i].more] for i in range(4)] == [["iban"], [], ["short_card"], []]


def test_mix_meets_targets(docs):
    taken = mixing.words_taken(docs)
    rows = taken.join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
        assert sum(r.taken for r in own) == round(target)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(taken.collect()) == sorted(mixing.words_taken(docs.repartition(3)).collect())


def test_schedule_spreads_sources(docs):
    sizes = mixing.document_sizes(docs)
    order = [r.source for r in mixing.mix(sizes, mixing.source_targets(sizes), block_words=16).orderBy("slot").collect()]
    half = len(order) // 2
    assert all(abs(order[:half].count(s) - order[half:].count(s)) <= 0.1 * len(order) for s in set(order))


def test_shared_lines(docs, rows, monkeypatch):
    expected = dict(zip((i for i, _ in rows), brute.shared_lines_dropped(rows), strict=True))
    for block in (lines.BLOCK_BYTES, 1):
        monkeypatch.setattr(lines, "BLOCK_BYTES", block)
        found = {r.doc.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in lines.drop_shared_lines(docs).collect()}
        assert found == expected


def test_perfect_hash_numbers_without_gaps():
    keys = np.random.default_rng(3).integers(0, 2**63, (2, 5000), dtype=np.uint64)
    numbers = lines.PerfectHash.build(*keys).number(*keys)
    assert sorted(numbers) == list(range(5000))


def test_near_duplicates(docs, rows):
    found = by_id(simhash.near_duplicate_groups(docs))
    codes = {i: simhash.fingerprint(t, 3) for i, t in rows}
    assert {i: r.code % 2**64 for i, r in found.items()} == codes
    assert {i: r.component_id for i, r in found.items()} == brute.near_groups(codes)


def test_near_codes_for_any_number_of_blocks(spark):
    draw = random.Random(1)
    codes = [draw.getrandbits(64) for _ in range(40)]
    codes += [c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ 1 for c in codes for _ in range(4)]
    frame = spark.createDataFrame([(c - 2**64 if c >> 63 else c,) for c in set(codes)], "code long")
    groups = brute.near_groups({c: c for c in set(codes)})
    for blocks in (4, 6):
        roots = {r.node % 2**64: r.root for r in simhash.connected(simhash.near_codes(frame, 3, blocks)).collect()}
        together = lambda label: {frozenset(c for c in groups if label(c) == label(d)) for d in groups}
        assert together(lambda c: roots.get(c, c)) == together(groups.get)


@pytest.mark.parametrize("at_once", [repeats.NEIGHBOURHOODS, 1])
def test_repeated_strings(docs, rows, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "NEIGHBOURHOODS", at_once)
    found = by_id(repeats.remove_repeats(docs, 60))
    expected = brute.without_repeats([t for _, t in rows], 60)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in (found[i] for i, _ in rows)] == expected


def test_toxic_words_are_learned(spark):
    """Made-up insult: half of the documents with labels hold it, as do the odd ones without."""
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices("red green blue black white grey".split(), k=40)) + (" blockhead!" if n % 2 else "")
    docs = spark.createDataFrame([(n, text(n)) for n in range(600)] + [(600, None), (601, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(300)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_chain(toxicity.labelled_sample(docs, labels))
    assert {r.doc_id for r in toxicity.classify(docs, chain).where("toxic").collect()} == set(range(1, 600, 2))
    assert toxicity.remove_category(docs, chain).count() == 302


def test_conversations_read_back(spark):
    """Made-up turns that quote the template's own marks."""
    tricky = ["<|end|>", r"<\|text|>", r"a\\<|", "<", "", None, "|end|>\n<|turn|>"] * 4
    turns = [(7, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(tricky)] + [(8, None, None, None), (8, None, None, None)]
    pieces = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    seven = pieces.where("conv_id = 7").orderBy("position").collect()
    assert chat.read_tagged("".join(r.piece for r in seven)) == [(r, t or "") for _, _, r, t in turns[:-2]]
    assert [chat.unescape(r.piece[r.loss_start : r.loss_end]) for r in seven if r.role == "assistant"] == [t or "" for t in tricky[1::2]]
    assert {r.conv_id: r.n_turns for r in chat.conversation_digests(pieces).collect()} == {7: len(tricky), 8: 2}


def test_rewriting_template_is_detected():
    """A template that marks only the last turn changes what it wrote for the one before."""
    locator = chat.TurnLocator(lambda turns: "".join(f"{t}\n" for _, t in turns[:-1]) + f"LAST {turns[-1][1]}\n", ["assistant"])
    assert [locator.add("user", t)[-1] > 0 for t in ("one", "two", "three")] == [False, True, True]


def test_main_text(spark):
    menu = "<div>Home News Sport Weather Travel Food Music Contact us today</div>"
    marked = "<nav>x</nav><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<div class='comments'>no</div></article>tail"
    html = [marked, marked, None, ""] + [f"{menu}<p>{n}th story of its own</p>" for n in range(5)]
    rows = [(n, None if n == 2 else "http://a.example/x", h, "clash") for n, h in enumerate(html)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    assert {r.page_id: r.text for r in found.collect()} == dict(
        enumerate(["A & B One two three"] * 2 + ["", ""] + [f"{n}th story of its own" for n in range(5)])
    )


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        quality.judge_quality(none, labels), mixing.words_taken(none), decontamination.contamination(none, items),
        pii.find_personal_data(none), lines.drop_shared_lines(none), simhash.near_duplicate_groups(none), repeats.remove_repeats(none),
        toxicity.classify(none, toxicity.fit_chain(toxicity.labelled_sample(none, labels))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.contamination(docs, items).where("n_hit > 0").count() == 0
