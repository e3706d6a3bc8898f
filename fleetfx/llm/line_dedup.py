"""Near-duplicate lines by MinHash, keeping one line of each group of near copies.

A line's character shingles fall into 64 bins whose smallest hashes are its
signature.  Lines that agree on all four bins of a band are candidates.  Their
sketches rule out most pairs that only look alike: long lines must agree on
half the bins; short lines, whose bins say little, have a bitmap of all their
shingles, which bounds the similarity and so never rules out a true pair.  The
others are compared exactly, and confirmed pairs are joined into components
across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows, whole_groups
from fleetfx.llm.components import components
from fleetfx.llm.near_vectors import connect
from fleetfx.llm.near_sets import blocks, packed_blocks, probably_in, similar_components, stars
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

# Short enough that a changed word leaves most of a short line's shingles as they are.
SHINGLE = 5
BINS = 64
BAND_ROWS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Its square, by which rolled hashes of 2 characters are shifted.
_MIX2 = np.uint64(pow(0x9E3779B97F4A7C15, 2, 1 << 64))
_EMPTY = np.uint32(0xFFFFFFFF)
# Lines that fill fewer bins than the first have no signature in their sketch, and from the second on no bitmap.
_FEW, _MANY = 48, 62
_SKETCH_PART = 32
# Groups of up to so many lines are compared together, larger ones by so many rows at once.
_SMALL, _ROWS = 64, 32
# The seed of Spark's xxhash64, by which a line is found again.
_SPARK_SEED = 42


def char_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-character shingles of the lines, and each one's line.

    A shorter line is one shingle.
    """
    padded = "".join(line + "\n" * max(1, SHINGLE - len(line)) for line in lines)
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(line) for line in lines], np.int64)
    counts = np.maximum(lengths - SHINGLE + 1, 1)
    two = codes[:-1] * _MIX
    two += codes[1:]
    four = two[:-2] * _MIX2
    four += two[2:]
    rolled = four[:-1]
    rolled *= _MIX
    rolled += codes[4:]
    rolled ^= rolled >> np.uint64(31)
    rolled *= _MIX
    # Shingles that reach beyond their line's end are left out.
    inside = np.repeat(np.tile([True, False], len(lines)), np.stack([counts, np.maximum(lengths + 1, SHINGLE) - counts], axis=1).ravel())
    return rolled[inside[: len(rolled)]], np.repeat(np.arange(len(lines)), counts)


def line_shingles(lines: list[str]) -> list[np.ndarray]:
    """Each line's sorted distinct shingle hashes."""
    hashes, line = char_shingles(lines)
    found = np.split(hashes, np.flatnonzero(line[1:] != line[:-1]) + 1)
    for one in found:
        one.sort()
    return [one[np.concatenate([[True], one[1:] != one[:-1]])] for one in found]


def _described(lines: list[str]) -> tuple[np.ndarray, list[bytes]]:
    hashes, line = char_shingles(lines)
    size = np.bincount(line, minlength=len(lines))
    signature = np.full(len(lines) * BINS, _EMPTY, np.uint32)
    cell = (hashes >> np.uint64(58)).view(np.int64)
    cell += np.repeat(np.arange(len(lines)) * BINS, size)
    np.minimum.at(signature, cell, (hashes >> np.uint64(20)).astype(np.uint32))
    signature = signature.reshape(-1, BINS)
    n_filled = np.count_nonzero(signature != _EMPTY, axis=1)
    partly = np.flatnonzero(n_filled < BINS)
    found = signature[partly]
    # The last filled bin up to each one, looking back past the first to the end.
    twice = np.tile(found != _EMPTY, 2)
    filled = np.maximum.accumulate(np.where(twice, np.arange(2 * BINS), 0), axis=1)[:, BINS:] & (BINS - 1)
    signature[partly] = np.take_along_axis(found, filled, axis=1)

    has_bits, has_bins = n_filled < _MANY, n_filled >= _FEW
    raw = np.zeros((len(lines), 3 + 2 * _SKETCH_PART), np.uint8)
    raw[:, :2] = np.minimum(size, 0xFFFF).astype("<u2").view(np.uint8).reshape(-1, 2)
    raw[:, 2] = has_bits + 2 * has_bins
    bits = np.zeros((np.count_nonzero(has_bits), 8 * _SKETCH_PART), bool)
    bit = (hashes[np.repeat(has_bits, size)] >> np.uint64(50)).astype(np.uint8)
    bits[np.repeat(np.arange(len(bits)), size[has_bits]), bit] = True
    raw[has_bits, 3 : 3 + _SKETCH_PART] = np.packbits(bits, axis=1)
    # The lowest bits of all bins, then the next ones, so that bins are compared 64 at once.
    for k, at in enumerate(range(3 + _SKETCH_PART, raw.shape[1], BINS // 8)):
        raw[:, at : at + BINS // 8] = np.packbits(signature & np.uint32(1 << k) != 0, axis=1)
    written = np.repeat(np.stack([has_bits | True, has_bits, has_bins], axis=1), [3, _SKETCH_PART, _SKETCH_PART], axis=1)
    data, ends = raw[written].tobytes(), np.cumsum(3 + _SKETCH_PART * (has_bits + 1 * has_bins)).tolist()
    return signature, [data[start:end] for start, end in zip([0, *ends], ends)]


def describe_lines(lines: list[str]) -> tuple[np.ndarray, list[bytes]]:
    """Signatures, a row for each line, and sketches.

    A signature holds the smallest hash in each bin; an empty bin takes over the
    one before it.
    """
    parts, at, size = [], 0, 0
    for i, line in enumerate(lines):
        size += len(line)
        # Arrays of this size stay in the processor's cache.
        if size > 1 << 15 or i == len(lines) - 1:
            parts.append(_described(lines[at : i + 1]))
            at, size = i + 1, 0
    return np.concatenate([p[0] for p in parts]), [sketch for p in parts for sketch in p[1]]


class Sketches:
    """Sketches side by side, to look at many pairs at once."""

    def __init__(self, raw: pa.Array):
        raw = raw.cast(pa.large_binary())
        cuts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2], np.uint8)[cuts[0] : cuts[-1]]
        # Sketches without one of the parts are read beyond their end.
        starts, data = cuts[:-1] - cuts[0], np.append(data, np.zeros(2 * _SKETCH_PART, np.uint8))
        sizes = data[starts] + data[starts + 1].astype(np.int32) * 256
        self.has_bits, self.has_bins = data[starts + 2] & 1 > 0, data[starts + 2] & 2 > 0
        part = lambda at: np.ascontiguousarray(data[at[:, None] + np.arange(_SKETCH_PART)].view(np.uint64).T)
        self.bits = part(starts + 3)
        self.bins = part(starts + 3 + _SKETCH_PART * self.has_bits)
        self.n_bits = np.bitwise_count(self.bits).sum(axis=0, dtype=np.int32)
        # Shingles beyond the first of each bit.
        self.more = sizes - self.n_bits

    def can_be_near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the lines of each pair (i, j) can have a similarity of 3/4 or more."""
        by_bits, by_bins = self.has_bits[i] & self.has_bits[j], self.has_bins[i] & self.has_bins[j]
        near = by_bits | by_bins
        if by_bits.any():
            # A bit that only one line has is a shingle, or more, that only this line has.
            common = sum(np.bitwise_count(x[i] & x[j]).astype(np.int32) for x in self.bits)
            apart = self.n_bits[i] + self.n_bits[j] - 2 * common
            near &= ~by_bits | (common + np.minimum(self.more[i], self.more[j]) >= 3 * apart)
        if by_bins.any():
            differ = self.bins[0][i] ^ self.bins[0][j]
            for x in self.bins[1:]:
                differ |= x[i] ^ x[j]
            near &= ~by_bins | (2 * np.bitwise_count(differ) <= BINS)
        return near


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signature), BINS // BAND_ROWS), np.uint64) + np.arange(BINS // BAND_ROWS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = (keys ^ signature[:, k::BAND_ROWS].astype(np.uint64)) * _MIX
        keys ^= keys >> np.uint64(32)
    # 48 bits are enough for candidates and shorter to shuffle.
    return (keys >> np.uint64(16)).view(np.int64)


def _lines(texts: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, sketch, bands); the last two only where a batch first meets a line."""

    def make():
        def split(doc_ids, raw):
            out = {"doc_id": [], "line_no": [], "line": []}
            new: dict[int, str] = {}
            first = []
            for doc_id, text in zip(doc_ids, raw):
                for i, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        code = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), _SPARK_SEED)
                        first.append(code not in new)
                        new.setdefault(code, line)
                        for name, value in zip(out, (doc_id, i, code)):
                            out[name].append(value)
            found, described = describe_lines(list(new.values())) if new else (np.zeros((0, BINS), np.uint32), [])
            sketches, bands = iter(described), map(bytes, _band_keys(found))
            out["sketch"] = [next(sketches) if is_new else None for is_new in first]
            out["bands"] = [next(bands) if is_new else None for is_new in first]
            out["line"] = np.array(out["line"], np.uint64).view(np.int64)
            return out

        return split

    return map_rows(texts, make, "doc_id long, line_no int, line long, sketch binary, bands binary")


def spanning_pairs(groups: np.ndarray, sketches: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of a group whose sketches can be near; equal ``groups`` stand together."""
    labels = np.arange(len(groups))
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    ends = np.append(starts[1:], len(groups))
    end = np.repeat(ends, ends - starts)
    left = np.flatnonzero(np.repeat(ends - starts <= _SMALL, ends - starts))
    for step in range(1, _SMALL):
        left = left[left + step < end[left]]
        if not len(left):
            break
        i = left[labels[left] != labels[left + step]]
        near = i[sketches.can_be_near(i, i + step)]
        connect(labels, near, near + step)
    for start, stop in zip(starts[ends - starts > _SMALL], ends[ends - starts > _SMALL]):
        for first in range(start, stop, _ROWS):
            rows, later = np.arange(first, min(first + _ROWS, stop)), np.arange(first, stop)
            # Most rows of a group of near copies are connected soon and only compared with the others.
            usual = labels[rows] == labels[first]
            for some, others in ((rows[usual], later[labels[later] != labels[first]]), (rows[~usual], later)):
                if len(some) and len(others):
                    a, b = np.nonzero(sketches.can_be_near(some[:, None], others))
                    connect(labels, some[a], others[b])
    moved = np.flatnonzero(labels != np.arange(len(groups)))
    return moved, labels[moved]


def _candidate_links(rows: DataFrame) -> DataFrame:
    """Edges (u, v) between lines of a block, from ``rows`` (block, item, sketch)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            items = table["item"].to_numpy()
            u, v = spanning_pairs(table["block"].to_numpy(), Sketches(pa.concat_arrays(table["sketch"].chunks)))
            yield stars(items[u], items[v])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(link, "u long, v long")


def _line_texts(texts: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """(line, text) for the lines named by ``wanted`` (doc_id, line_no, line)."""
    places = scratch.save(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "line")).alias("places")))
    found = probably_in(texts, "doc_id", places, "doc_id").join(places, "doc_id")
    # The outer function splits a text once for all of its places.
    named = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform("places", lambda at: F.struct(at["line"].alias("line"), F.get(lines, at["line_no"]).alias("text"))),
    )
    named = found.select(F.inline(F.flatten(named)))
    # Rows that share a doc_id can have different lines at the same place.
    return named.where(F.xxhash64("text") == F.col("line")).dropDuplicates(["line"])


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, component_doc_id, component_line_no, kept) for each line with a visible character.

    Lines are separated by line feeds and numbered from 0.  The component
    columns name the first line, by doc_id and number, among the near copies
    that a line is connected with; that line alone is kept.  Documents without
    text give no rows and rows that repeat a doc_id repeat its lines, of which
    all copies of the first are kept; rows without doc_id are left out.  Other
    columns are ignored.  Different lines with equal 64-bit hashes count as one.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    lines = scratch.save(_lines(texts))
    described = lines.where("sketch is not null")
    candidates = blocks(packed_blocks(described.select("bands", "line"), lines.count() * BINS // BAND_ROWS), scratch)
    sketches = described.select("line", "sketch").dropDuplicates(["line"])
    rows = candidates.join(sketches, F.col("item") == F.col("line")).select("block", "item", "sketch")
    clusters = scratch.save(components(_candidate_links(rows), scratch))
    likely = probably_in(described.select("doc_id", "line_no", "line"), "line", clusters, "node")
    clustered = likely.join(clusters, F.col("line") == F.col("node"), "left_semi")
    places = clustered.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at")).select("at.*", "line")
    values = scratch.save(_line_texts(texts, places, scratch))
    weights = clusters.join(values, F.col("node") == F.col("line")).select("node", "component", F.length("text").alias("weight"))
    found = scratch.save(similar_components(weights, values, line_shingles, scratch))
    grouped = lines.select("doc_id", "line_no", "line").join(found, F.col("line") == F.col("node"), "left")
    grouped = grouped.select("doc_id", "line_no", F.coalesce("component", "line").alias("_c"))
    first = grouped.groupBy("_c").agg(F.min(F.struct("doc_id", "line_no")).alias("_first"))
    own = (F.col("doc_id") == F.col("_first.doc_id")) & (F.col("line_no") == F.col("_first.line_no"))
    return grouped.join(first, "_c").select(
        "doc_id", "line_no", F.col("_first.doc_id").alias("component_doc_id"), F.col("_first.line_no").alias("component_line_no"), own.alias("kept")
    )


def drop_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`duplicate_lines` doesn't keep.

    A document that loses all its lines goes; one that had none stays, and so
    does a row without doc_id.  ``n_chars``, where there is such a column,
    follows the new text.  Other columns stay as they are.  An empty table
    gives an empty result.
    """
    gone = duplicate_lines(docs).where("not kept").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("lines"))
    # One column beside those of the documents, under a name that they don't have.
    name = "gone" + "_" * max(len(c) for c in docs.columns)
    marked = docs.join(gone.select("id", F.col("lines").alias(name)), docs["doc_id"].cast("long") == gone["id"], "left").select(*[docs[c] for c in docs.columns], name)
    left = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.when(~F.array_contains(name, i), x)), lambda x: x.isNotNull())
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cut = marked.withColumn("text", text).where(F.col(name).isNull() | F.col("text").rlike(r"[^\s]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents with its group of near copies."""
    return duplicate_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
