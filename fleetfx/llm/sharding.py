"""Sharding by a k-d tree over document metadata, with DataFrame functions only.

The space of source, language, size and id is split at weighted medians along
the dimension that is widest among a node's documents, until every leaf holds
one shard's share of the bytes.  Equal texts form one point and so share a
shard; only a group of more than an eighth of a shard is spread over several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.llm.hot_keys import attach
from fleetfx.llm.ranks import with_rank
from fleetfx.llm.scratch import Scratch

DIMENSIONS = ["_source", "_lang", "_size", "_id"]
# A position in a dimension takes the upper 31 bits of a key, a hash that tells equal positions apart the lower 31.
_HALF = 31


def _with_place(groups: DataFrame, column: str, total: int, scratch: Scratch) -> DataFrame:
    """Replace a binary column by the place of each value among the distinct ones in their order."""
    values = groups.groupBy(column).agg(F.count(F.lit(1)).alias("_count"))
    placed = attach(groups, with_rank(values, [], [column], "_place", scratch), column, "_count", total)
    return placed.withColumn(column, F.col("_place").cast("double")).drop("_place")


def _with_nodes(rows: DataFrame, nodes: list[dict]) -> DataFrame:
    """Add what is known of each row's node (at most one entry per shard, so the table can be broadcast)."""
    types = {"node": "int", "dimension": "int", "low": "long", "log_width": "int", "cut": "long", "upper": "int"}
    entries = [F.struct(*[F.lit(n[name]).cast(kind).alias(f"_{name}") for name, kind in types.items()]) for n in nodes]
    # Written as literals: a table made from Python objects starts Python workers to read them.
    table = rows.sparkSession.range(1).select(F.inline(F.array(*entries))).withColumnRenamed("_node", "_n")
    joined = rows.join(F.broadcast(table), F.col("_node") == F.col("_n"), "left")
    place = F.element_at(F.array(*DIMENSIONS), F.col("_dimension"))
    return joined.withColumn("_key", F.shiftleft(place, _HALF) + F.col("_tie"))


def _descend(rows: DataFrame, nodes: list[dict]) -> DataFrame:
    """Move each row of a split node to the child on its side of the cut."""
    upper = F.coalesce(F.col("_key") >= F.col("_cut"), F.lit(False))
    return _with_nodes(rows, nodes).select(
        *[c for c in rows.columns if c != "_node"], F.when(upper, F.col("_upper")).otherwise(F.col("_node")).alias("_node")
    )


def _find_cuts(points: DataFrame, shards_of: dict[int, int], target: float) -> list[dict]:
    """For each node, named by its first shard, the widest dimension and the cut that halves its shards.

    A cut is found by histograms of the node's bytes over its keys, each
    inside one bin of the last, until that bin's bytes no longer matter.
    """
    ends = [f(d).alias(f.__name__ + d) for d in DIMENSIONS for f in (F.min, F.max)]
    nodes = []
    for r in points.groupBy("_node").agg(F.sum("_bytes").alias("bytes"), *ends).collect():
        if (shards := shards_of[r["_node"]]) > 1:
            widest = max(DIMENSIONS, key=lambda d: r[f"max{d}"] - r[f"min{d}"])
            nodes.append(
                {"node": r["_node"], "dimension": DIMENSIONS.index(widest) + 1, "low": 0, "log_width": 2 * _HALF, "cut": 0,
                 "upper": r["_node"] + shards // 2, "wanted": r["bytes"] * (shards // 2) / shards}
            )
    todo = nodes
    while todo:
        at = _with_nodes(points, todo).withColumn("_at", F.col("_key") - F.col("_low"))
        inside = at.where("_at >= 0 and shiftright(_at, _log_width) = 0")
        bins = inside.groupBy("_node", F.expr("shiftright(_at, greatest(_log_width - 10, 0))").alias("bin"))
        found: dict[int, list] = {n["node"]: [] for n in todo}
        # At most 1024 bins for each of fewer nodes than shards.
        for r in bins.agg(F.sum("_bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect():
            found[r["_node"]].append((r["bin"], r["bytes"], r["n"]))
        left = []
        for node in todo:
            step = max(node["log_width"] - 10, 0)
            for i, size, n in sorted(found[node["node"]]):
                low = node["low"] + (i << step)
                node["cut"] = low + (1 << step)
                if size < node["wanted"]:
                    node["wanted"] -= size
                elif n == 1 or size < target / 1000 or not step:
                    node["cut"] -= (1 << step) if 2 * node["wanted"] < size else 0
                    break
                else:
                    node["low"], node["log_width"] = low, step
                    left.append(node)
                    break
        todo = left
    return nodes


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row of ``docs``.

    Reads doc_id, text, source and lang; other columns are ignored.  ``size``
    is the text's UTF-8 bytes plus 16.  ``law`` is "bytes": shards have nearly
    equal sizes.  A null text counts as empty, null metadata as the lowest
    value; repeated rows are placed once each; with fewer texts than shards
    some shards stay empty.  ``slot`` numbers a shard's rows from 0.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = scratch.save(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
            *[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(f"_{c}") for c in ("source", "lang")],
        )
    )
    groups = rows.groupBy("_text").agg(
        F.sum("size").alias("_bytes"),
        F.min("_source").alias("_source"),
        F.min("_lang").alias("_lang"),
        F.log2(F.min("size")).alias("_size"),
        F.coalesce(F.min("doc_id"), F.lit(0)).cast("double").alias("_id"),
    )
    groups = scratch.save(groups)
    total = groups.count()
    groups = scratch.save(_with_place(_with_place(groups, "_source", total, scratch), "_lang", total, scratch))
    ends = groups.agg(F.sum("_bytes").alias("bytes"), *[f(d).alias(f.__name__ + d) for d in DIMENSIONS for f in (F.min, F.max)]).first()
    target = (ends["bytes"] or 0) / shards
    scaled = {
        d: ((F.col(d) - F.lit(ends[f"min{d}"])) / F.lit((ends[f"max{d}"] - ends[f"min{d}"]) or 1.0) * ((1 << _HALF) - 1)).cast("long")
        for d in DIMENSIONS
    } if target else {d: F.lit(0).cast("long") for d in DIMENSIONS}
    large = F.col("_bytes") * 8 > target
    keyed = scratch.save(
        rows.select("doc_id", "size", "text_crc32", "_text")
        .join(groups.select("_text", large.alias("_large"), *[c.alias(d) for d, c in scaled.items()]), "_text")
        .select(
            "doc_id", "size", "text_crc32", *DIMENSIONS, F.lit(0).alias("_node"),
            F.shiftrightunsigned(F.xxhash64("_text", F.when(F.col("_large"), F.col("doc_id"))), 64 - _HALF).alias("_tie"),
        )
    )
    points = scratch.save(keyed.groupBy("_node", "_tie", *DIMENSIONS).agg(F.sum("size").alias("_bytes")))
    shards_of, levels = {0: shards}, []
    while nodes := _find_cuts(points, shards_of, target):
        levels.append(nodes)
        for node in nodes:
            both, lower = shards_of[node["node"]], node["upper"] - node["node"]
            shards_of |= {node["node"]: lower, node["upper"]: both - lower}
        points = scratch.save(_descend(points, nodes))
    for nodes in levels:
        keyed = _descend(keyed, nodes)
    placed = keyed.select("doc_id", "size", "text_crc32", F.col("_node").alias("shard"))
    return with_rank(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot", scratch).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
