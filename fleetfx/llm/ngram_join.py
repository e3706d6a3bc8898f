"""Exact self-join of documents whose word 5-grams have a Jaccard similarity of 3/4 or more.

1. Equal sets of shingles are one set from here on.
2. Two similar sets share a shingle among the first quarter of each, in any
   order common to all; shingles that many documents share come last in it.
   Sets that share such a shingle form a block.
3. In each block an R-tree over count vectors finds the pairs whose overlap
   can be large enough, and connects them.
4. Connected sets are compared exactly, again through the tree, and the
   confirmed links give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows
from fleetfx.llm.components import components
from fleetfx.llm.count_tree import packed_counts, spanning_links, unpacked_counts
from fleetfx.llm.near_sets import blocks, linked, shared_blocks, similar_components
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

SHINGLE = 5
# Shingles in more than one of this many documents come last in the common order.
COMMON = 1000


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's 5-word shingles.

    Words are separated by ASCII white space, A-Z count as a-z.  A text of
    fewer words is one shingle, a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = (rolled ^ codes[k : len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def _common_shingles(texts: DataFrame, rows: int) -> np.ndarray:
    """Shingles of more than ``rows / COMMON`` documents; at most COMMON times a document's mean count of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text) for text in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n > max(1, batch.num_rows // COMMON)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.where(F.col("n") > max(50, rows // COMMON)).select("shingle").collect()
    return np.sort(np.array([r[0] for r in often], np.int64).view(np.uint64))


def _described(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Size, digest, first shingles in the common order, and point of each text's set."""

    def make():
        def describe(doc_ids, raw):
            out = {"doc_id": doc_ids, "n": [], "digest": [], "first": [], "point": []}
            for text in raw:
                members = shingles(text)
                late = np.searchsorted(common, members, "right") > np.searchsorted(common, members)
                first = len(members) - (75 * len(members) + 99) // 100 + 1 if len(members) else 0
                out["n"].append(len(members))
                out["digest"].append(hashlib.md5(members.tobytes()).digest())
                # 48 bits are enough for candidates and shorter to shuffle.
                out["first"].append((np.concatenate([members[~late], members[late]])[:first] >> np.uint64(16)).view(np.int64))
                out["point"].append(packed_counts(members))
            return out

        return describe

    return map_rows(texts, make, "doc_id long, n long, digest binary, first array<long>, point binary")


def _within_bound():
    """Links between sets whose count vectors leave room for a similarity of 3/4."""

    def pairs_of(rows: list[dict]) -> list[tuple[int, int]]:
        points = np.array([unpacked_counts(r["point"]) for r in rows])
        return spanning_links(points, np.array([r["n"] for r in rows]))

    return pairs_of


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (``doc_id``, ``text``).

    component_id is the smallest doc_id that similar pairs connect a document
    with, its own included.  Null, empty and blank texts have no shingles and
    are linked with nothing.  Repeated rows give a row each; a doc_id with
    several texts is one document that is linked by each of them.  A row without
    doc_id gets no component.  An empty table gives an empty result.  Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    sets = scratch.save(_described(texts, _common_shingles(texts, texts.count())))
    named = sets.where("n > 0 and doc_id is not null")
    equal = scratch.save(named.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    # One row for each set, under the smallest doc_id that has it.
    kept = named.join(equal, (named["digest"] == equal["digest"]) & (F.col("doc_id") == F.col("first_id")), "left_semi")
    kept = kept.dropDuplicates(["digest"])

    firsts = kept.select(F.explode("first").alias("key"), F.col("doc_id").alias("item"))
    rows = blocks(shared_blocks(firsts), scratch).join(kept.select("doc_id", "n", "point"), F.col("item") == F.col("doc_id"))
    clusters = scratch.save(components(linked(rows.select("block", "item", F.struct("n", "point")), _within_bound), scratch))
    members = clusters.join(kept.groupBy("doc_id").agg(F.sum("n").alias("weight")), F.col("node") == F.col("doc_id"))
    # Only texts that are in a cluster are moved.
    compared = texts.join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").repartition("doc_id").dropDuplicates()
    first = sets.join(equal, "digest", "left").select("doc_id", "n", F.when(F.col("n") > 0, F.col("first_id")).alias("first_id"))
    several = first.where("doc_id is not null").groupBy("doc_id").agg(F.min("first_id").alias("u"), F.max("first_id").alias("_most")).where("u <> _most")
    known = first.join(several, "doc_id").where("u <> first_id").select("u", F.col("first_id").alias("v")).distinct()
    found = similar_components(members.select("node", "component", "weight"), compared, lambda raw: [shingles(text) for text in raw], scratch, known)
    return first.join(found, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near copies."""
    return join_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
