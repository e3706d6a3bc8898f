"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of texts labelled good and
one of the whole corpus, give each document the log ratio of its probability
under the two.  Adding Gumbel noise and keeping the k highest sums draws k
documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows
from fleetfx.llm.ranks import with_rank
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

# Words, and runs of other characters, over UTF-8 bytes.
_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
BUCKETS = 1 << 14
# Occurrences by which the target model leans on the corpus model, so that few labels give weights near 1.
PRIOR = 256 * BUCKETS


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Hash buckets of the text's single tokens and token pairs, one entry for each occurrence."""
    tokens = _TOKEN.findall(text or b"")
    codes = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) >> np.uint64(23)
    return (np.concatenate([codes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences by bucket in all rows and in the rows marked ``target``; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[0] += found
                if target:
                    totals[1] += found
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, totals[0][seen], totals[1][seen])], ["bucket", "n", "n_target"])

    parts = docs.select(F.col("text").cast("binary"), "target").mapInArrow(count, "bucket long, n long, n_target long")
    counts = np.zeros((2, BUCKETS))
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("t")).collect():
        counts[:, r["bucket"]] = r["n"], r["t"]
    return counts


def resample(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 7, keep: int | None = None, prior: float = PRIOR
) -> DataFrame:
    """(doc_id, log_weight, sample_key, selected) for each row of ``docs`` (``doc_id``, ``text``).

    The target model learns from documents whose ``labels.quality`` is 1,
    among at most ``max_labels`` labelled ids; the corpus model counts all
    rows.  Without ``keep``, as many documents are drawn as the ratio expects
    to come from the target: the sum of min(1, p * weight), p being the share
    of good labels.  Without any good label every weight is 1 and all rows are
    selected.  Null and empty texts have weight 1.  Keys that tie are drawn by
    doc_id; repeated rows share their fate unless the last place falls on them.
    """
    scratch = Scratch(docs.sparkSession, "importance")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").cast("long").alias("_id"), F.col("quality").cast("int").alias("_quality"))
        .distinct()
        .orderBy(F.xxhash64("_id", F.lit(seed)), "_id", "_quality")
        .limit(max_labels)
    )
    share = sample.agg(F.avg("_quality")).first()[0] or 0.0
    good = sample.where("_quality = 1").select("_id").distinct()
    # At most max_labels ids, so the broadcast has a fixed bound.
    marked = texts.join(F.broadcast(good), texts["doc_id"] == good["_id"], "left")
    counts = _gram_counts(marked.select("text", F.col("_id").isNotNull().alias("target")))
    corpus = (counts[0] + 1) / (counts[0] + 1).sum()
    ratio = np.log((counts[1] + prior * corpus) / (counts[1].sum() + prior) / corpus)

    def make():
        def weigh(doc_ids, raw):
            return {"doc_id": doc_ids, "log_weight": [float(ratio[ngram_buckets(text)].sum()) for text in raw]}

        return weigh

    weights = map_rows(texts.select("doc_id", F.col("text").cast("binary")), make, "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = scratch.save(weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))))
    if keep is None:
        expected = F.sum(F.least(F.lit(1.0), F.exp(F.least(F.lit(0.0), F.col("log_weight") + float(np.log(share or 1.0))))))
        keep = int(np.ceil(keyed.agg(expected).first()[0] or 0)) if counts[1].any() else keyed.count()
    ranked = with_rank(keyed.withColumn("_down", -F.col("sample_key")), [], ["_down", "doc_id"], "_rank", scratch)
    return ranked.select("doc_id", "log_weight", "sample_key", (F.col("_rank") < keep).alias("selected"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight and selection of every document, towards documents labelled good."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
