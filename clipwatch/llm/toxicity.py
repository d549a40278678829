"""Toxicity categories predicted one after another, each model seeing the ones before it.

A chain has a linear model per category.  Besides the text, a model gets the probabilities of the
earlier categories.  It learns from probabilities that were predicted for held-out folds, as these are
no better than those it will see for new documents.

Words count by their first letters, so that related words are one feature.  Only stems whose documents
are in a category clearly more or less often than others become features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.session import reliable_checkpoint

#: Toxicity comes after low quality, as shouting and spam hint at it.
CATEGORIES = ("low_quality", "toxic")
#: Labelled documents that the models learn from, about; a random but repeatable choice.
SAMPLE_ROWS = 8_000
FOLDS = 4
#: Letters of a stem; longer words have one of each length.
SHORT, LONG = 5, 7
#: Features of a category at most, and how many standard deviations from chance they must be.
FEATURES, DEVIATIONS = 500, 5.0
LEAST_DOCS = 3
RIDGE = 0.3
#: A document is in a category from this probability on.
CUTOFF = 0.5


@dataclass(frozen=True)
class Chain:
    """Stems by feature number, and for each category weights (stems, earlier categories, constant)."""

    stems: dict[str, int]
    categories: tuple[str, ...]
    weights: tuple[np.ndarray, ...]


def stems_of(text: str | None) -> list[str]:
    """Stems of all words in lower case, repeats included."""
    words = (text or "").lower().split()
    return [w[:SHORT] for w in words] + [w[:LONG] for w in words if len(w) > SHORT]


def stem_features(text: str | None, stems: dict[str, int]) -> np.ndarray:
    """How often each feature's stem occurs, over the square root of the number of stems."""
    own = stems_of(text)
    found = [stems[s] for s in own if s in stems]
    return 10 * np.bincount(np.array(found, np.int64), minlength=len(stems)) / max(1, len(own)) ** 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``low_quality`` and ``toxic`` of about ``SAMPLE_ROWS`` documents with both labels.

    A document with several rows of labels is in a category if any of them says so; null labels say nothing.
    """
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        (1 - F.min("quality")).cast("double").alias("low_quality"), F.max("toxic").cast("double").alias("toxic")
    ).dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "_labelled"), F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = known.where(drawn)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).drop("_labelled")


def fold_of(doc_id: str) -> Column:
    """The fold of a document; rows with one ID are in one fold."""
    return F.pmod(F.xxhash64(F.lit("fold"), doc_id), F.lit(FOLDS)).cast("int")


def choose_stems(labelled: DataFrame, categories: Sequence[str]) -> list[list[str]]:
    """Stems whose share of documents in some category is far from that of all documents.

    The first list is chosen on all documents, the others each on those outside one fold, so that a fold's
    labels have no part in what its documents are judged by.
    """
    kind = ", ".join(f"{c} double" for c in categories)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted(set(stems_of(t.as_py()))) for t in batch["text"]]
            rows = pa.array(np.repeat(np.arange(len(own)), [len(s) for s in own]))
            columns = [pa.array([s for stems in own for s in stems], pa.string())]
            names = ["fold", *categories]
            yield pa.RecordBatch.from_arrays([*columns, *(batch[c].take(rows) for c in names)], ["stem", *names])

    def sums(left_out: int | None) -> list[Column]:
        inside = F.lit(True) if left_out is None else F.col("fold") != left_out
        named = {f"docs_{left_out}": F.lit(1), **{f"{c}_{left_out}": F.col(c) for c in categories}}
        return [F.coalesce(F.sum(F.when(inside, value)), F.lit(0)).cast("double").alias(name) for name, value in named.items()]

    choices = [None, *range(FOLDS)]
    every_sum = [column for n in choices for column in sums(n)]
    folded = labelled.withColumn("fold", fold_of("doc_id"))
    totals = folded.agg(*every_sum).first()
    counts = folded.select("text", "fold", *categories).mapInArrow(distinct, f"stem string, fold int, {kind}").groupBy("stem").agg(*every_sum)
    far = {}
    for n in choices:
        docs, everything = F.col(f"docs_{n}"), totals[f"docs_{n}"]
        for category in categories:
            share = totals[f"{category}_{n}"] / max(1.0, everything)
            expected = docs * share
            spread = F.sqrt(expected * (1 - share) * (1 - docs / (everything + 1)))
            distance = F.abs(F.try_divide(F.col(f"{category}_{n}") - expected, spread))
            far[f"{category}_{n}"] = F.when(docs >= LEAST_DOCS, distance)
    telling = reliable_checkpoint(
        counts.select("stem", *(value.alias(f"far_{name}") for name, value in far.items())).where(" or ".join(f"far_{name} > {DEVIATIONS}" for name in far))
    )
    chosen: list[set[str]] = [set() for _ in choices]
    best = [
        telling.where(F.col(f"far_{c}_{n}") > DEVIATIONS).orderBy(F.desc(f"far_{c}_{n}"), "stem").limit(FEATURES).select(F.lit(at).alias("at"), "stem")
        for at, n in enumerate(choices)
        for c in categories
    ]
    for row in reduce(DataFrame.union, best).collect():
        chosen[row["at"]].add(row["stem"])
    return [sorted(stems) for stems in chosen]


#: Score of documents in a category of which no example is known.
NEVER = -30.0


def _fit(x: np.ndarray, y: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with ridge penalty on some rows and columns (both 0 or 1); others get 0.

    Newton's method; each step is found by conjugate gradients, so neither parts of ``x`` nor a matrix of all
    pairs of columns are made.
    """
    weights = np.zeros(x.shape[1])
    times = lambda w: (x @ w.astype(np.float32)).astype(float)
    sums = lambda r: ((rows * r).astype(np.float32) @ x).astype(float) * columns
    score = times(weights)
    loss = lambda s, w: rows @ (np.logaddexp(0, s) - y * s) + RIDGE / 2 * w @ w
    for _ in range(30):
        p = _chance(score)
        left = -(sums(p - y) + RIDGE * weights)
        way, step, size = left, np.zeros(len(weights)), left @ left
        if not size:
            break
        enough = 0.01 * size
        for _ in range(50):
            curved = sums(p * (1 - p) * times(way)) + RIDGE * way
            far = size / (way @ curved)
            step, left = step + far * way, left - far * curved
            size, before = left @ left, size
            if size < enough:
                break
            way = left + size / before * way
        now, change = loss(score, weights), times(step)
        while loss(score + change, weights + step) > now and np.abs(step).max() > 1e-4:
            step, change = step / 2, change / 2
        weights, score = weights + step, score + change
        if now - loss(score, weights) < 1e-5 * now:
            break
    return weights


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES) -> Chain:
    """Fit the models in turn on ``doc_id``, ``text`` and a 0/1 column per category.

    The driver holds at most ``FEATURES`` numbers per category and fold for each labelled document, however long
    its text; as folds mostly agree on their stems, it is about ``FEATURES`` per category.  A category without positive examples is never predicted.
    """
    chosen = choose_stems(labelled, categories)
    stems = {stem: n for n, stem in enumerate(dict.fromkeys(stem for own in chosen for stem in own))}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stem_features(text, stems) for text in batch["text"]]
            place = [np.flatnonzero(x).astype(np.int32).tobytes() for x in found]
            value = [x[x != 0].astype(np.float32).tobytes() for x in found]
            yield pd.DataFrame({"fold": batch["fold"], "place": place, "value": value} | {c: batch[c] for c in categories})

    schema = "fold int, place binary, value binary, " + ", ".join(f"{c} double" for c in categories)
    rows = labelled.withColumn("fold", fold_of("doc_id")).mapInPandas(features, schema).toPandas()
    # The order of rows must not depend on how they are spread over tasks.
    rows = rows.sort_values(["fold", "place", "value", *categories], ignore_index=True)
    fold = rows.pop("fold").to_numpy()
    # All stems, then the categories and a constant.
    x = np.zeros((len(rows), len(stems) + len(categories) + 1), np.float32)
    x[:, -1] = 1
    for n, (place, value) in enumerate(zip(rows.pop("place"), rows.pop("value"), strict=True)):
        x[n, np.frombuffer(place, np.int32)] = np.frombuffer(value, np.float32)
    weights = []
    for c, category in enumerate(categories):
        y = rows[category].to_numpy()
        columns = np.zeros((FOLDS + 1, x.shape[1]))
        columns[:, [*range(len(stems), len(stems) + c), -1]] = 1
        for own, names in zip(columns, chosen, strict=True):
            own[[stems[s] for s in names]] = 1
        held_out = np.zeros(len(rows))
        for n in range(FOLDS):
            held_out[fold == n] = _chance(x[fold == n] @ _fit(x, y, fold != n, columns[n + 1]).astype(np.float32))
        model = _fit(x, y, np.ones(len(rows)), columns[0])
        if not y.any():
            model[-1] = NEVER
        # Stems chosen for folds only come last and have no weight here.
        weights.append(np.concatenate((model[: len(chosen[0])], model[len(stems) : len(stems) + c], model[-1:])))
        x[:, len(stems) + c] = held_out
    return Chain({stem: n for n, stem in enumerate(chosen[0])}, tuple(categories), tuple(weights))


def chances(chain: Chain, text: Column) -> Column:
    """Probability of each category for a column of texts, as a struct; 0 for texts without words."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        result = np.zeros((len(texts), len(chain.categories)))
        for n, content in enumerate(texts):
            if content and not content.isspace():
                known = stem_features(content, chain.stems)
                for c, weights in enumerate(chain.weights):
                    result[n, c] = _chance(np.concatenate((known, result[n, :c], [1.0])) @ weights)
        return pd.DataFrame(result, columns=list(chain.categories))

    return F.pandas_udf(predict, ", ".join(f"{c} double" for c in chain.categories))(text)


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, probability ``p_<category>`` and verdict ``<category>`` for every row of ``docs``."""
    scored = docs.select("doc_id", chances(chain, F.col("text")).alias("_p"))
    return scored.select(
        "doc_id",
        *(F.col(f"_p.{c}").alias(f"p_{c}") for c in chain.categories),
        *((F.col(f"_p.{c}") >= CUTOFF).alias(c) for c in chain.categories),
    )


def remove_category(docs: DataFrame, chain: Chain, category: str = "toxic") -> DataFrame:
    """``docs`` without the documents in the category; all columns stay, and so do null texts."""
    return docs.where(chances(chain, F.col("text"))[category] < CUTOFF)
