"""Exact search for near-duplicate vectors by cosine, comparing tiles of vectors in the order of their principal axes.

1. Equal vectors are one vector from here on, with the number of its copies.
2. All vectors are turned onto their principal axes, the axis with most of
   their length first.  A pair's cosine is at most the product sum over the
   leading axes plus the product of what is left of both lengths, so most pairs
   are given up before their other axes are looked at.
3. Vectors are ordered by the first axis and cut into tiles.  Pairs of tiles
   too far apart on it are left out; every other pair is one piece of work.
4. A piece of work counts each vector's links and connects linked vectors by a
   spanning forest, so a large group of near copies stays small in the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows, whole_groups
from fleetfx.llm.components import components
from fleetfx.llm.hot_keys import attach
from fleetfx.llm.ranks import with_rank
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

THRESHOLD = 0.9
# Most bytes that a tile's vectors take as doubles.
TILE_BYTES = 1 << 24
_BLOCK = 1024
# More than the rounding errors of a product sum in single precision.
_SLACK = 1e-4


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """(vec_id, digest, vector): the numbers as ``kind`` without zeros at the end, and their checksum; null where unusable."""

    def make():
        def pack(vec_ids, raw):
            digests, packed = [], []
            for vec_id, values in zip(vec_ids, raw):
                vector = None
                if vec_id is not None and values is not None and None not in values:
                    # Adding 0 turns -0 into 0.
                    x = np.trim_zeros(np.array(values, kind) + 0, "b")
                    if len(x) and np.isfinite(x).all():
                        vector = x.tobytes()
                digests.append(vector and hashlib.md5(vector).digest())
                packed.append(vector)
            return {"vec_id": vec_ids, "digest": digests, "vector": packed}

        return pack

    return map_rows(vectors, make, "vec_id long, digest binary, vector binary")


def unit_rows(packed: list[bytes], width: int, kind: str) -> np.ndarray:
    """Vectors of length 1 as doubles, a row each, filled up with zeros to ``width``."""
    out = np.zeros((len(packed), width))
    for row, vector in zip(out, packed):
        x = np.frombuffer(vector, kind)
        row[: len(x)] = x
    # Scaled first, because squares of very large or small numbers don't fit a double.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _axes(distinct: DataFrame, width: int, kind: str) -> np.ndarray:
    """Principal axes of all vectors, a column each, the one with most of their length first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = unit_rows(batch.column(0).to_pylist(), width, kind)
                total += x.T @ x
        cells = [pa.array(np.arange(width * width)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(cells, ["cell", "product"])

    sums = distinct.select("vector").mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    rows = sums.toPandas().sort_values("cell")
    matrix = rows["product"].to_numpy().reshape(width, width)
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of items that the pairs (a, b) link; a group's label is its smallest item."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _linked(a: np.ndarray, b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose cosine reaches ``threshold``.

    ``bounds_a`` and ``bounds_b`` hold the leading axes and, last, the length
    of the rest, so their product sum is a bound of the cosine.
    """
    open_pairs = bounds_a @ bounds_b.T >= threshold - _SLACK
    if open_pairs.mean() > 0.05:
        return np.nonzero(a @ b.T >= threshold)
    i, j = np.divmod(np.flatnonzero(open_pairs), len(b))
    near = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[near], j[near]


def compare_tiles(x: np.ndarray, copies: np.ndarray, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row of ``x``, copies of linked rows counted, and the smallest row it is connected with.

    Rows before ``split`` are compared with those from there on, or with each
    other if nothing is left there.  Columns are in the order of the axes.
    """
    # The leading axes hold three eighths of the squared lengths; with fewer, many more pairs stay open.
    lead = min(x.shape[1], 1 + int(np.searchsorted(np.cumsum((x**2).mean(axis=0)), 0.375)))
    rest = np.linalg.norm(x[:, lead:], axis=1, keepdims=True)
    bounds = np.concatenate([x[:, :lead], rest], axis=1).astype(np.float32)
    links, labels = np.zeros(len(x), np.int64), np.arange(len(x))
    alone = split == len(x)
    for p in range(0, split, _BLOCK):
        for q in range(p if alone else split, len(x), _BLOCK):
            rows, others = slice(p, min(p + _BLOCK, split)), slice(q, q + _BLOCK)
            i, j = _linked(x[rows], x[others], bounds[rows], bounds[others], threshold)
            i, j = i + p, j + q
            if alone:
                once = i < j
                i, j = i[once], j[once]
            links += np.bincount(i, copies[j], len(x)).astype(np.int64) + np.bincount(j, copies[i], len(x)).astype(np.int64)
            connect(labels, i, j)
    return links, labels


def _tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """(first, second) tiles, the first not after the second, whose vectors can be near enough.

    ``tiles`` holds the range (low, high) of the first axis in each ``tile``,
    numbered in the order of that axis.
    """
    pairs = tiles.withColumn("second", F.explode(F.sequence("tile", tiles.agg(F.max("tile")).scalar())))
    other = tiles.select(F.col("tile").alias("_tile"), F.col("low").alias("_low"))
    # The angle between two vectors is at least the difference of their angles to an axis.
    angle = lambda c: F.acos(F.greatest(F.least(F.col(c), F.lit(1.0)), F.lit(-1.0)))
    near = angle("high") - angle("_low") <= float(np.arccos(threshold)) + _SLACK
    return pairs.join(other, F.col("second") == F.col("_tile")).where(near).select(F.col("tile").alias("first"), "second")


def _links(placed: DataFrame, axes: np.ndarray, kind: str, threshold: float, tile: int, scratch: Scratch) -> DataFrame:
    """(id, links, root) of linked vectors, a row for each piece of work that found links."""
    tiled = placed.withColumn("tile", F.floor(F.col("place") / tile))
    pairs = scratch.save(_tile_pairs(scratch.save(tiled.groupBy("tile").agg(F.min("along").alias("low"), F.max("along").alias("high"))), threshold))
    side = lambda column, chosen: tiled.join(chosen, F.col("tile") == F.col(column)).select("first", "second", "tile", "id", "copies", "vector")
    work = side("first", pairs).unionByName(side("second", pairs.where("first < second")))
    work = work.select(F.xxhash64("first", "second").alias("piece"), (F.col("tile") == F.col("first")).alias("is_first"), "id", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            pieces = table["piece"].to_numpy()
            for rows in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(pieces)) + 1):
                part = table.slice(int(rows[0]), len(rows))
                x = unit_rows(part["vector"].to_pylist(), len(axes), kind) @ axes
                ids = part["id"].to_numpy()
                links, labels = compare_tiles(x, part["copies"].to_numpy(), int(np.sum(part["is_first"].to_numpy())), threshold)
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[found], links[found], ids[labels[found]])], ["id", "links", "root"])

    return work.repartition("piece").sortWithinPartitions("piece", F.desc("is_first")).mapInArrow(compare, "id long, links long, root long")


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (``vec_id``, ``embedding``).

    n_links counts the other vectors whose cosine with this one is
    ``threshold`` or more; component_id is the smallest vec_id that such links
    lead to, and only the vector with that id is kept.  Vectors that are null,
    zero, or hold nulls or numbers that aren't finite are linked with nothing,
    and so are rows without vec_id; all those are kept.  A shorter vector counts
    as having zeros at its end.  Repeated rows are vectors of their own that
    share a component.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    typed = vectors.select(F.col("vec_id").cast("long"), "embedding")
    kind = "<f4" if typed.schema["embedding"].dataType.elementType == FloatType() else "<f8"
    if kind == "<f8":
        typed = typed.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rows = scratch.save(_packed(typed, kind))
    usable = rows.where("digest is not null")
    distinct = scratch.save(usable.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("id"), F.min("vector").alias("vector")))
    total, longest = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.max(F.length("vector")), F.lit(0))).first()
    width = max(1, longest // np.dtype(kind).itemsize)
    axes = _axes(distinct, width, kind)

    def make():
        def place(digests, copies, ids, packed):
            return {"id": ids, "copies": copies, "vector": packed, "along": unit_rows(packed, width, kind) @ axes[:, 0]}

        return place

    along = map_rows(distinct, make, "id long, copies long, vector binary, along double")
    placed = scratch.save(with_rank(along, [], ["along", "id"], "place", scratch))
    found = scratch.save(_links(placed, axes, kind, threshold, max(1, TILE_BYTES // (8 * width)), scratch))
    groups = components(found.select(F.col("id").alias("u"), F.col("root").alias("v")), scratch)
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    described = distinct.select("digest", "copies", "id").join(counted, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    values = scratch.save(
        described.select("digest", F.col("copies").alias("n"), "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return attach(rows.select("vec_id", "digest"), values, "digest", "n", total).select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding with its links and its component of near copies."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
