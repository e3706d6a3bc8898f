"""Toxicity classifier that scores mentions of groups alike.

A logistic model over the presence of words and word beginnings.  Training
adds a counterfactual penalty: each labelled text that names a group is paired
with the same text naming another one, and the squared change of score counts
as loss.  A group's name therefore can't carry weight of its own just because
it is common in toxic examples.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows
from fleetfx.llm.identity_terms import GROUPS

ship_by_value(__name__)

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def features_of(word: str) -> list[str]:
    """The word itself and, marked with a hyphen, its beginnings."""
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if len(word) > n)]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _fold(doc_id: str):
    return F.crc32(F.col(doc_id).cast("string")) % 5


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: the checksum of its id divides by 5."""
    return F.coalesce(_fold(doc_id) == 0, F.lit(False))


def _choose_features(sample: DataFrame, most: int, strictness: float) -> list[str]:
    """Features whose share of toxic texts stands out from chance over all tested features."""

    def make():
        def explode(texts, toxic):
            found = [(f, t) for text, t in zip(texts, toxic) for f in {f for w in words_of(text) for f in features_of(w)}]
            return {"feature": [f for f, _ in found], "toxic": [t for _, t in found]}

        return explode

    n, n_toxic = sample.agg(F.count("toxic"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n:
        return []
    counts = map_rows(sample, make, "feature string, toxic int").groupBy("feature").agg(F.count("toxic").alias("n"), F.sum("toxic").alias("t"))
    clean = F.col("n") - F.col("t")
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), F.col("n") * (n_toxic / n)) + part(clean, F.col("n") * (1 - n_toxic / n)))
    scored = counts.where((F.col("n") > 2) & (F.col("t") * n > F.col("n") * n_toxic)).withColumn("g", evidence)
    # The likelihood ratio that one feature in all those tested passes by chance.
    tested = max(2, scored.count())
    return [r["feature"] for r in scored.where(F.col("g") > strictness * float(np.log(tested))).orderBy(F.desc("g"), "feature").limit(most).collect()]


def _swap(words: set[str], seed: int) -> set[str] | None:
    """The words with each group's name replaced by another one of its line, or None without any."""
    swapped = set(words)
    for line in GROUPS:
        for i, term in enumerate(line):
            if term in words:
                swapped.discard(term)
                swapped.add(line[(i + 1 + seed % (len(line) - 1)) % len(line)])
    return swapped if swapped != words else None


def fit_logistic(x: np.ndarray, y: np.ndarray, pairs: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Weights, bias last, by Newton steps on log loss + ridge * |w|^2 / 2 + fairness * |pairs w|^2 / 2."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    fixed = ridge * np.eye(x.shape[1])
    fixed[-1, -1] = 1e-3
    fixed[:-1, :-1] += fairness * pairs.T @ pairs
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, x.T @ (p - y) + fixed @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_features: int = 1000, ridge: float = 0.1,
    fairness: float = 10.0, strictness: float = 1.4,
) -> dict[str, float]:
    """Feature weights; the bias has the key "".

    Learns from at most ``max_rows`` distinct labelled texts that aren't held
    out, chosen by a hash of their ids, and from the ``max_features`` features
    that tell toxic texts best, so that the fit stays small.  Without labels of
    both kinds only the bias is left.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
        .groupBy(F.col("doc_id").cast("long").alias("_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.col("text").cast("string").alias("text"))
    # At most max_rows ids, so the broadcast has a fixed bound.
    sample = texts.join(F.broadcast(ids), F.col("_doc") == F.col("_id")).groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    try:
        chosen = _choose_features(sample, max_features, strictness)
        names = sorted({*chosen, *(f for line in GROUPS for term in line for f in features_of(term))})
        column = {name: i for i, name in enumerate(names)}

        def make():
            def index(words):
                return sorted({column[f] for w in words for f in features_of(w) if f in column})

            def lookup(raw, toxic):
                words = [words_of(text) for text in raw]
                other = [_swap(w, zlib.crc32((text or "").encode("utf-8", "replace"))) for w, text in zip(words, raw)]
                return {"toxic": toxic, "own": [index(w) for w in words], "other": [w and index(w) for w in other]}

            return lookup

        rows = map_rows(sample, make, "toxic int, own array<int>, other array<int>").collect()
    finally:
        sample.unpersist()
    if not rows:
        return {"": -3.0}
    x = np.zeros((len(rows), len(names)), np.float32)
    pairs = np.zeros((sum(r["other"] is not None for r in rows), len(names)), np.float32)
    at = 0
    for i, r in enumerate(rows):
        x[i, r["own"]] = 1
        if r["other"] is not None:
            pairs[at, r["own"]] += 1
            pairs[at, r["other"]] -= 1
            at += 1
    w = fit_logistic(x, np.array([r["toxic"] for r in rows], float), pairs, ridge, fairness)
    return {name: float(v) for name, v in zip([*names, ""], w) if v or not name}


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (``doc_id``, ``text``).

    Whole texts are scored; a null or empty text gets the score of a text
    without known words.  Repeated rows give a row each, other columns are
    ignored.
    """

    def make():
        class Known(dict):
            def __missing__(self, word):
                found = tuple(f for f in features_of(word) if f in weights)
                if len(self) > 500_000:
                    self.clear()
                self[word] = found
                return found

        known = Known()

        def score(doc_ids, texts):
            totals = [
                weights[""] + sum(weights[f] for f in {f for found in map(known.__getitem__, words_of(text)) for f in found})
                for text in texts
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals), -500, 500)))
            return {"doc_id": doc_ids, "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return score

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = map_rows(texts, make, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_toxicity(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
