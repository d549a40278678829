"""Cleaning and mixing of a document corpus, stage by stage.

``run(spark, data_dir)`` takes the tables ``documents``, ``labels`` and ``benchmark`` of a folder
through all of ``STAGES``.  Each stage works on every document that the one before it kept; its result
is written as Parquet under the folder named by ``spark.checkpoint.dir`` and read from there.

The first stage numbers the rows it keeps.  Later stages remove documents by that number, so a row stays or
goes for its own text, whether its ID is null, repeated or its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwatch.llm import decontamination, lines, mixing, simhash, toxicity
from clipwatch.llm.jobs import table
from clipwatch.llm.text import ROW_KEY, with_row_keys
from clipwatch.session import unique_name, work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labelled ones, does not call toxic, with row keys."""
    chain = toxicity.fit_chain(toxicity.labelled_sample(docs, table(spark, data_dir, "labels")))
    return toxicity.remove_category(docs, chain, "toxic").withColumn(ROW_KEY, F.monotonically_increasing_id())


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    kept = lines.drop_shared_lines(docs)
    return kept.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest ID, of each group of near-duplicates; null IDs come last."""
    keyed = with_row_keys(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(ROW_KEY).alias("row"))
    groups = simhash.near_duplicate_groups(keyed.select(rank.alias("doc_id"), "text"))
    copies = groups.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias("_copy"))
    kept = keyed.join(copies, F.col(ROW_KEY) == F.col("_copy"), "left_anti")
    return kept if ROW_KEY in docs.columns else kept.drop(ROW_KEY)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """For each document, the words that the weighted mix of sources takes from it.

    Rows with one ID count separately.  The mixed text itself is :func:`clipwatch.llm.mixing.mix` joined with
    the documents that the stage before kept.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.col(ROW_KEY).alias("row"))
    taken = mixing.words_taken(with_row_keys(docs).withColumn("doc_id", row))
    return taken.withColumn("doc_id", F.col("doc_id.id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the result of the last."""
    docs = table(spark, data_dir, "documents")
    folder = work_folder(spark, unique_name("corpus"))
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
