"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept; its result is written before the next one reads it.
Decisions name documents by doc_id, so the filtering stages leave out rows that
have none.  Null and empty texts are kept until packing, where they are a single
end mark; other columns pass through; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.llm.importance import resample
from fleetfx.llm.line_dedup import drop_duplicate_lines
from fleetfx.llm.ngram_join import join_similar
from fleetfx.llm.packing import pack_documents
from fleetfx.llm.scratch import Scratch
from fleetfx.llm.toxicity import score_toxicity, train


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    named = docs.where("doc_id is not null")
    return named.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't predict as toxic."""
    weights = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, weights).where("predicted = 1"))


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by importance towards those labelled good."""
    return _without(docs, resample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).where("not selected"))


def dedup_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line or nearly so."""
    return drop_duplicate_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies; of rows with the same doc_id and text, one."""
    kept = _without(docs, join_similar(docs).where("component_id <> doc_id"))
    # A written table, so that Spark knows that it is small and doesn't shuffle the texts.
    repeated = Scratch(spark, "repeated-ids").save(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", select_quality),
    ("line dedup", dedup_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir`` and return the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
