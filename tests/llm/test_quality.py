"""Certified quality rules on samples of ordinary size."""

from clipwatch.llm import quality


def test_small_strata_get_cutoffs(spark):
    """Made-up texts: 250 good and 5 poor documents in each of four languages; every word of the poor has a symbol."""
    rows = []
    for n in range(4 * 255):
        poor = n % 255 >= 250
        text = " ".join(f"w{n}x{i}" + "#" * poor for i in range(60))
        rows.append((n, text, ("en", "de", "fr", "es")[n // 255], int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = quality.judge_quality(table.drop("quality"), table.select("doc_id", "quality")).collect()
    assert {r.doc_id for r in verdicts if r.kept} == {n for n, *_, good in rows if good}
    assert not any(r.base_failed for r in verdicts)


def test_cutoffs_stop_before_good_documents(spark):
    """A tenth of the good documents has symbols in a third of its words, so no cutoff may go that low."""
    text = lambda n: " ".join(f"w{n}x{i}" + "#" * (n % 10 == 0 and i % 3 == 0) for i in range(60))
    docs = spark.createDataFrame([(n, text(n), "en") for n in range(400)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(n, 1) for n in range(400)], "doc_id long, quality int")
    found = quality.certified_cutoffs(quality.text_measures(docs), labels).collect()
    assert {r.rule: r.cutoff for r in found} == dict.fromkeys(quality.RULES, 0.34)


def test_copies_are_one_trial(spark):
    """Three hundred copies of one good document certify nothing."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "en")] * 300, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.certified_cutoffs(quality.text_measures(docs), labels).count() == 0
