"""SentencePiece encoding and decoding of documents of any length.

Long documents are cut into chunks of equal length, wherever that falls.  Each
chunk yields a matrix of best scores between the pieces that may cross its two
ends.  Matrices are multiplied in blocks, and the products of a document's
blocks tell which piece crosses each end of a block; from there every block
finds the pieces inside it on its own.  The chunks are then encoded between
those pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows, slices
from fleetfx.llm.piece_lattice import SPACE, PieceLattice, best_states, max_plus
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

CHUNK_CHARS = 1 << 15
# Rows encoded or decoded at once; their texts and ids stand in memory several times.
ROWS = 1000
# Matrices that one task multiplies; the longest text, 2 GiB, has as many blocks at most.
BLOCK = 256


def _marked(text: Column) -> Column:
    """The text as the model sees it: one more space at the start, spaces marked."""
    return F.when(text != "", F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))).otherwise("")


def _chunks(texts: DataFrame, chunk: int, margin: int) -> DataFrame:
    """(text_id, chunk, length, stretch): each text cut once, with ``margin`` characters of its neighbours around a chunk."""
    # A possessive pattern takes the characters one after the other without a way back.
    parts = texts.select("text_id", F.regexp_extract_all("marked", F.lit(f"(?s).{{1,{chunk}}}+"), F.lit(0)).alias("parts"))

    def stretch(part: Column, i: Column) -> Column:
        before = F.coalesce(F.substring(F.get("parts", i - 1), -margin, margin), F.lit(""))
        after = F.coalesce(F.substring(F.get("parts", i + 1), 1, margin), F.lit(""))
        return F.struct(i.alias("chunk"), F.length(part).alias("length"), F.concat(before, part, after).alias("stretch"))

    return parts.select("text_id", F.inline(F.transform("parts", stretch)))


def _with_matrices(chunks: DataFrame, model: bytes, margin: int) -> DataFrame:
    """Add each chunk's matrix, and how far each piece that may cross its end reaches into the next chunk."""

    def make():
        lattice = PieceLattice(model)

        def transfer(text_ids, numbers, lengths, texts):
            scores, rows, skips = [], [], []
            for number, length, text in zip(numbers, lengths, texts):
                begin = margin if number else 0
                matrix = lattice.transfer(text, begin, begin + length)
                scores.append(matrix.astype(np.float32).ravel())
                rows.append(len(matrix))
                skips.append([end - begin - length for _, end in lattice.crossing(text, begin + length)])
            return {"text_id": text_ids, "chunk": numbers, "length": lengths, "stretch": texts, "scores": scores, "rows": rows, "skips": skips}

        return transfer

    return map_rows(
        chunks.repartition("text_id", "chunk"), make,
        "text_id string, chunk int, length int, stretch string, scores array<float>, rows int, skips array<int>",
    )


def _matrix(row: dict) -> np.ndarray:
    return np.array(row["scores"], np.float32).reshape(row["rows"], -1)


def _borders(chunks: DataFrame) -> DataFrame:
    """(text_id, chunk, begin, end): how far the pieces that cross a chunk's two ends reach beyond them."""
    number = F.floor(F.col("chunk") / BLOCK).cast("int").alias("block")
    blocks = chunks.groupBy("text_id", number).agg(F.sort_array(F.collect_list(F.struct("chunk", "scores", "rows", "skips"))).alias("chunks"))

    def make_products():
        def multiply(text_ids, numbers, blocks):
            products = [reduce(max_plus, map(_matrix, block)) for block in blocks]
            return {
                "text_id": text_ids, "block": numbers, "scores": [p.ravel() for p in products], "rows": [len(p) for p in products],
                "skips": [block[-1]["skips"] for block in blocks],
            }

        return multiply

    products = map_rows(blocks, make_products, "text_id string, block int, scores array<float>, rows int, skips array<int>")
    texts = products.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("block", "scores", "rows", "skips"))).alias("blocks"))

    def make_scan():
        def scan(text_ids, texts):
            found = []
            for text_id, blocks in zip(text_ids, texts):
                states = best_states([_matrix(b) for b in blocks])
                skips = [b["skips"][state] for b, state in zip(blocks, states)]
                found += zip([text_id] * len(blocks), range(len(blocks)), [0, *states], [*states, None], [0, *skips])
            return dict(zip(("id", "number", "first", "last", "skip"), zip(*found)))

        return scan

    ends = map_rows(texts, make_scan, "id string, number int, first int, last int, skip int")
    known = blocks.join(ends, (F.col("text_id") == F.col("id")) & (F.col("block") == F.col("number")))

    def make_backtrace():
        def trace(text_ids, blocks, firsts, lasts, skips):
            found = []
            for text_id, chunks, first, last, skip in zip(text_ids, blocks, firsts, lasts, skips):
                matrices = [_matrix(c) for c in chunks]
                matrices[0] = matrices[0][first : first + 1]
                if last is not None:
                    matrices[-1] = matrices[-1][:, last : last + 1]
                inner = [c["skips"][state] for c, state in zip(chunks, best_states(matrices))]
                borders = [skip, *inner, 0 if last is None else chunks[-1]["skips"][last]]
                found += zip([text_id] * len(chunks), [c["chunk"] for c in chunks], borders, borders[1:])
            return dict(zip(("text_id", "chunk", "begin", "end"), zip(*found)))

        return trace

    return map_rows(known.select("text_id", "chunks", "first", "last", "skip"), make_backtrace, "text_id string, chunk int, begin int, end int")


def _encode(rows: DataFrame, key: str, model: bytes) -> DataFrame:
    """(key, chunk, text, ids) from (key, chunk, marked)."""

    def make():
        lattice = PieceLattice(model)

        def encode(keys, numbers, raw):
            texts = [text.replace(SPACE, " ") for text in raw]
            return {
                key: keys, "chunk": numbers, "ids": [np.frombuffer(lattice.encode(text), np.int32) for text in raw],
                "text": [text[1:] if number == 0 else text for number, text in zip(numbers, texts)],
            }

        return encode

    return map_rows(rows.select(key, "chunk", "marked"), make, f"{key} {rows.schema[key].dataType.simpleString()}, chunk int, text string, ids array<int>", ROWS)


def encode_pieces(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, chunk, text, ids) for each row of ``docs`` (``doc_id``, ``text``).

    A document's ids are those of its chunks, from 0, one after the other;
    ``text`` is the part that a chunk's ids stand for.  A null or empty text
    is one chunk without ids; repeated rows give their chunks each; an empty
    table gives an empty one; other columns are ignored.  ``model_path`` is a
    byte-pair model, by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    model = Path(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    margin = PieceLattice(model).longest
    if chunk <= 2 * margin:
        raise ValueError(f"chunks need more than {2 * margin} characters")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") >= chunk
    whole = texts.where(~is_long).select("doc_id", F.lit(0).alias("chunk"), _marked(F.col("text")).alias("marked"))

    long_texts = texts.where(is_long).withColumn("text_id", F.sha2("text", 256))
    distinct = long_texts.dropDuplicates(["text_id"]).select("text_id", _marked(F.col("text")).alias("marked"))
    chunks = Scratch(docs.sparkSession, "pieces").save(_with_matrices(_chunks(distinct, chunk, margin), model, margin))
    first = F.when(F.col("chunk") > 0, margin).otherwise(0) + F.col("begin")
    part = F.substring("stretch", first + 1, F.col("length") - F.col("begin") + F.col("end"))
    parts = chunks.select("text_id", "chunk", "length", "stretch").join(_borders(chunks), ["text_id", "chunk"]).select("text_id", "chunk", part.alias("marked"))
    encoded = long_texts.select("doc_id", "text_id").join(_encode(parts, "text_id", model), "text_id").drop("text_id")
    return _encode(whole, "doc_id", model).unionByName(encoded)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, chunk, ids, text) from (doc_id, chunk, ids); the inverse of :func:`encode_pieces`.

    Null ids give a null text.  The mark that stands for spaces comes back as
    a space.
    """
    model = Path(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(PieceLattice(model).text_of, pa.large_binary())
        for batch in slices(batches, ROWS):
            numbers, ids = batch.column("chunk").to_pylist(), batch.column("ids")
            offsets = ids.offsets.to_numpy()
            # The bytes of all pieces stand one after the other, so a row's text is one slice of them.
            found = known.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
            joined = memoryview(found.buffers()[2] or b"")
            ends = np.frombuffer(found.buffers()[1], np.int64) if len(found) else np.zeros(1, np.int64)
            places = ends[offsets - offsets[0]].tolist()
            texts = [str(joined[a:b], "utf-8", "replace").replace(SPACE, " ") for a, b in zip(places, places[1:])]
            texts = [text[1:] if number == 0 else text for number, text in zip(numbers, texts)]
            texts = pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    columns = encoded.select(F.col("doc_id").cast("long"), F.col("chunk").cast("int"), F.col("ids").cast("array<int>"))
    return columns.mapInArrow(decode, "doc_id long, chunk int, ids array<int>, text string")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, by chunk, with the checksum of the text that they decode to."""
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return decode_pieces(encoded).select("doc_id", "chunk", "ids", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
