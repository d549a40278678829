"""Corpus reports by name: each takes the session and the folder that holds the tables
``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.llm import decontamination, filters, lines, mixing, pages, pii, quality, repeats, search, shards, simhash, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mixing.words_taken(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from.

    ``items_sha256`` is the SHA-256 of the item IDs, sorted as strings and joined by commas.
    """
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans found.

    ``base_sha256`` is the SHA-256 of the spans found by pattern and checksum alone, written as in ``spans``.
    """
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k.name) for k in pii.BASE_KINDS),
        F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"),
        pii.span_list(F.concat("base", "more")).alias("spans"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after dropping those that many documents share.

    ``kept_sha256`` is the SHA-256 of the lines that stay, joined by line feeds.
    """
    kept = lines.drop_shared_lines(table(spark, data_dir, "documents"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest ID in its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select("doc_id", code.alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    texts = pages.extract_main_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of low quality and toxicity for every document, and whether it is rejected for either."""
    docs = table(spark, data_dir, "documents")
    chain = toxicity.fit_chain(toxicity.labelled_sample(docs, table(spark, data_dir, "labels")))
    return toxicity.classify(docs, chain)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document inside strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    kept = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal size in bytes.

    ``law`` names what is equal.  ``grown_shard`` is null, as another number of shards moves many documents.
    """
    placed = shards.shard_documents(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its text may come from."""
    return search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of filters."""
    return filters.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
