"""Steps shared by similarity joins: blocks of candidates, and exact comparison within clusters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import whole_groups
from fleetfx.llm.components import components
from fleetfx.llm.count_tree import GROUPS, group_counts, shared_members, similar, spanning_links
from fleetfx.llm.near_vectors import connect
from fleetfx.llm.scratch import Scratch
from fleetfx.llm.tiles import tile_pairs

ship_by_value(__name__)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 4096
# Pairs of key and item in a bucket, on average, and those that a task sorts into buckets at once.
_BUCKET, _AT_ONCE = 1 << 18, 1 << 20
# Values read together, so that small groups don't pay for a call each.
_TOGETHER = 256
# Bits that mark wanted keys; as a table of 64 each they take some MB.
_MARKS = 1 << 25


def shared_blocks(keys: DataFrame) -> DataFrame:
    """(key, segment, members) for keys that several items have; a segment has up to 4096 members."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, segment, seen = None, [], 0, set()

        def closed() -> Iterator[tuple]:
            # A block that another key of this task gave already adds nothing.
            if segment or (len(members) > 1 and (mark := hash(tuple(members))) not in seen):
                if not segment:
                    seen.add(mark)
                yield key, segment, members

        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            out = []
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
            ends = np.append(starts[1:], len(keys))
            # Only the first and last run of a batch can be part of a longer one.
            for at in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(keys))):
                if keys[starts[at]] != key:
                    out += closed()
                    key, members, segment = keys[starts[at]], [], 0
                for item in ids[starts[at] : ends[at]].tolist():
                    if len(members) == _SEGMENT:
                        out.append((key, segment, members))
                        members, segment = [], segment + 1
                    if not members or members[-1] != item:
                        members.append(item)
            if len(seen) > 500_000:
                seen.clear()
            yield _block_batch(out)
        yield _block_batch(list(closed()))

    return keys.toDF("key", "item").repartition("key").sortWithinPartitions("key", "item").mapInArrow(
        gather, "key long, segment int, members array<long>"
    )


def _into_buckets(keys: DataFrame, buckets: int) -> DataFrame:
    """(bucket, keys, items): pairs of ``keys`` (keys, item) whose key falls into a bucket, side by side."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            found, items = (np.concatenate(x) for x in zip(*held))
            # The upper bits of the product depend on all bits of the key.
            bucket = ((found.view(np.uint64) * _MIX >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, found, items = bucket[order], found[order], items[order]
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            cuts = pa.array(np.append(starts, len(bucket)).astype(np.int32) * 8).buffers()[1]
            sides = [pa.Array.from_buffers(pa.binary(), len(starts), [None, cuts, pa.py_buffer(x)]) for x in (found, items)]
            return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *sides], ["bucket", "keys", "items"])

        for batch in batches:
            raw = batch.column(0).to_pylist()
            found = np.frombuffer(b"".join(raw), np.int64)
            if len(found):
                held.append((found, np.repeat(batch.column(1).to_numpy(), [len(x) // 8 for x in raw])))
                size += len(found)
            if size >= _AT_ONCE:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    return keys.mapInArrow(pack, "bucket int, keys binary, items binary")


def shared_segments(keys: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys that several items have, in segments: each one's key, number and start, and the items of all."""
    order = np.argsort(keys)
    keys, items = keys[order], items[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    several = same[1:] | same[:-1]
    keys, items = keys[several], items[several]
    order = np.lexsort((items, keys))
    keys, items = keys[order], items[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])])[: len(keys)]
    keys, items = keys[new], items[new]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    sizes = np.diff(np.append(starts, len(keys)))
    within = np.arange(len(keys)) - np.repeat(starts, sizes)
    kept = np.repeat(sizes > 1, sizes)
    keys, items, within = keys[kept], items[kept], within[kept]
    starts = np.flatnonzero(within % _SEGMENT == 0)
    return keys[starts], within[starts] // _SEGMENT, starts, items


def packed_blocks(keys: DataFrame, n_pairs: int) -> DataFrame:
    """What :func:`shared_blocks` gives, for many keys that mostly have one item.

    ``keys`` (keys, item) holds an item's keys as the bytes of 64-bit integers.  Keys travel in buckets, whose number follows ``n_pairs``, about the number
    of pairs of a key and an item.  A bucket is held in memory, and so are all
    items of a key, with 16 bytes each.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            buckets = table.column(0).to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = table.slice(start, end - start)
                sides = (np.frombuffer(b"".join(part.column(i).to_pylist()), np.int64) for i in (1, 2))
                key, segment, starts, items = shared_segments(*sides)
                members = pa.ListArray.from_arrays(np.append(starts, len(items)).astype(np.int32), items)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(segment.astype(np.int32)), members], ["key", "segment", "members"])

    packed = _into_buckets(keys, n_pairs // _BUCKET + 1)
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, "key long, segment int, members array<long>")


def _block_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["key", "segment", "members"])


def blocks(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """(block, item): any two items that share a key of ``segments`` share a block.

    ``segments`` comes from :func:`shared_blocks` or :func:`packed_blocks`.  Keys with the same items give one block.  A key of more items than a
    segment gives a block for each pair of its segments.
    """
    segments = scratch.save(segments)
    # Only a full first segment can have others after it.
    is_whole = (F.col("segment") == 0) & (F.size("members") < _SEGMENT)
    parts = segments.where(~is_whole)
    other = parts.select(F.col("key").alias("_k"), F.col("segment").alias("_s"), F.col("members").alias("_m"))
    crossed = parts.join(other, (F.col("key") == F.col("_k")) & (F.col("segment") < F.col("_s")), "left")
    both = F.when(F.col("_m").isNull(), F.col("members")).otherwise(F.concat("members", "_m"))
    found = segments.where(is_whole).select("members").unionByName(crossed.select(both.alias("members")))
    named = found.select(F.xxhash64("members").alias("block"), "members").dropDuplicates(["block"])
    return named.select("block", F.explode("members").alias("item"))


def probably_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, to spare a join their shuffle.

    Every row whose key is wanted stays.  Up to some ten million wanted keys,
    most other rows go; with more keys, more of them stay.  Rows without a key go.
    """
    place = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(_MARKS))
    at = lambda mark: mark.bitwiseAND(F.lit(63)).cast("int")
    marked = wanted.select(place(wanted_key).alias("_mark"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at(F.col("_mark")))
    marks = marked.groupBy(F.shiftright("_mark", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.where(F.col(key).isNotNull()).join(F.broadcast(marks), F.shiftright(place(key), 6) == F.col("_word"))
    return found.where(F.getbit("_bits", at(place(key))) == 1).select(*rows.columns)


Link = Callable[[list], list[tuple[int, int]]]


def stars(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    """Edges (u, v) that connect the same items as the given ones, each leading to the smallest item connected."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    labels = np.arange(len(nodes))
    connect(labels, at[: len(u)], at[len(u) :])
    moved = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["u", "v"])


def linked(groups: DataFrame, make: Callable[[], Link], read: Callable[[list], list] = list) -> DataFrame:
    """Edges (u, v) that connect the linked items of each group of ``groups`` (group, item, value).

    The function that ``make`` returns gets a group's values and returns the
    pairs of positions to link.  ``read`` turns the values of one or more groups
    into what that function gets.  A group is held in memory as a whole.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs_of = make()
        for table in whole_groups(batches, "group"):
            keys, items = table.column(0).to_numpy(), table.column(1).to_numpy()
            edges = []
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)).tolist()
            start = first = last = 0
            for k, end in enumerate(ends):
                if end > last:
                    first, last = start, next((e for e in ends[k:] if e - start >= _TOGETHER), len(keys))
                    values = read(table.column(2).slice(first, last - first).to_pylist())
                if end - start > 1:
                    edges += [(items[start + i], items[start + j]) for i, j in pairs_of(values[start - first : end - first])]
                start = end
            u, v = (np.array(x, np.int64) for x in (zip(*edges) if edges else ((), ())))
            yield stars(u, v)

    return groups.toDF("group", "item", "value").repartition("group").sortWithinPartitions("group").mapInArrow(link, "u long, v long")


def similar_components(
    candidates: DataFrame, values: DataFrame, sets_of: Callable[[list], list[np.ndarray]], scratch: Scratch, known: DataFrame | None = None
) -> DataFrame:
    """(node, component) over pairs of items whose sets have a Jaccard similarity of 3/4 or more.

    ``candidates`` (node, component, weight) holds the clusters inside which
    all such pairs lie, with the size of each item's set; ``values`` (item,
    value) what ``sets_of`` turns into sorted sets of hashes.  An item with several
    values is linked by each of them.  ``known`` holds edges (u, v) to add.
    """

    def make():
        def pairs_of(sets):
            # Most groups are a pair, for which points would cost more than the comparison.
            if len(sets) == 2:
                return [(0, 1)] if similar(shared_members(*sets), len(sets[0]) + len(sets[1])) else []
            sizes = np.array([len(s) for s in sets])
            # About a member in each group tells unrelated sets apart.
            groups = min(GROUPS, max(64, 1 << int(sizes.max()).bit_length()))
            points = np.array([group_counts(s, groups) for s in sets])
            return spanning_links(points, sizes, lambda i, j: similar(shared_members(sets[i], sets[j]), sizes[i] + sizes[j]))

        return pairs_of

    tiles = tile_pairs(candidates, "component", "node", "weight", 1 << 21)
    compared = tiles.join(values.toDF("_item", "_value"), F.col("node") == F.col("_item")).select("_tile", "node", "_value")
    edges = linked(compared, make, sets_of)
    return components(edges.unionByName(known) if known is not None else edges, scratch)
