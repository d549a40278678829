"""Stages of the corpus pipeline on rows whose IDs are null or repeated."""

import corpus_pipeline

#: Made-up texts.
STORY, PASSAGE = (" ".join(f"{w}{n}" for n in range(40)) for w in ("story", "passage"))
OTHERS = [" ".join(f"{w}{n}" for n in range(40)) for w in ("red", "green", "blue", "grey")]


def test_rows_are_removed_for_their_own_text(spark, scratch_dir):
    rows = [(1, STORY), (None, STORY), (None, OTHERS[0]), (None, PASSAGE), (None, OTHERS[1])]
    rows += [(2, OTHERS[2]), (2, OTHERS[2]), (2, OTHERS[3]), (2, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    assert once.columns == docs.columns
    unique = [(1, STORY), (None, OTHERS[0]), (None, OTHERS[1]), (2, OTHERS[2]), (2, OTHERS[3])]
    assert sorted(map(str, once.collect())) == sorted(str(r) for r in spark.createDataFrame([*unique, (2, PASSAGE)], docs.schema).collect())
    clean = corpus_pipeline.remove_benchmarks(spark, once, scratch_dir)
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in spark.createDataFrame(unique, docs.schema).collect())


def test_rows_with_one_id_are_mixed_separately(spark, scratch_dir):
    """Made-up sources: a's target is twice its size, so each of its rows is taken twice."""
    rows = [(1, OTHERS[0], "a"), (1, OTHERS[1], "a"), (None, OTHERS[2], "a")] + [(n, f"{STORY} {n}", "b") for n in range(2, 30)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), scratch_dir).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 2 * r.size for r in mixed)
    assert sorted((str(r.doc_id), r.taken) for r in mixed if r.source_size == 120) == [("1", 80), ("1", 80), ("None", 80)]


def test_all_stages_in_order(spark, scratch_dir):
    """A folder without rows gives no rows, and a null text or an ID used twice stops no stage."""
    odd = [(1, STORY, "a", "en"), (1, STORY, "a", "en"), (None, None, None, None), (3, "", "b", "en"), (4, PASSAGE, "b", None)]
    for name, rows in (("empty", []), ("odd", odd)):
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, PASSAGE)] if rows else [], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = corpus_pipeline.run(spark, folder)
        sizes = sorted(r.size for r in found.select("size").collect())
        # The empty texts are copies of each other.
        assert sizes == ([0, 40] if rows else [])
