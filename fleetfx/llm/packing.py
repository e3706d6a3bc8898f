"""Packing tokenized documents into fixed-length sequences by their length histogram.

Documents are encoded once and cut into pieces of at most one sequence.  Only
the histogram of piece lengths (one count per length) reaches the driver,
where shortest-pack-first placement turns it into packing patterns: lengths
are placed longest first, each into the pattern with the most room left.
Patterns are joined back to the pieces by each piece's rank among the pieces
of its length.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows
from fleetfx.llm.byte_bpe import added_tokens, encoder
from fleetfx.llm.ranks import with_rank
from fleetfx.llm.scratch import Scratch

ship_by_value(__name__)

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, rank_lines: bytes, added: dict[str, int], size: int, end_id: int) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut them into pieces of at most ``size`` ids."""
    end = int(end_id).to_bytes(4, "little")

    def make():
        encode = encoder(rank_lines, added)

        def pieces(doc_ids, texts):
            out = {"doc_id": [], "start": [], "length": [], "ids_crc32": [], "doc_tokens": []}
            for doc_id, text in zip(doc_ids, texts):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    for name, value in zip(out, (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        out[name].append(value)
            return out

        return pieces

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, PIECES)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, piece lengths in each) for a histogram of lengths from 1 to ``size``."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            most = max((r for r in room if room[r]), default=0)
            if most < length:
                room.setdefault(size - length, []).append((left, (length,)))
                break
            count, lengths = room[most].pop()
            placed = min(left, count)
            if count > placed:
                room[most].append((count - placed, lengths))
            room.setdefault(most - length, []).append((placed, (*lengths, length)))
            left -= placed
    return [pattern for patterns in room.values() for pattern in patterns]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted, one for each place in a pattern."""
    rows, used, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame, tokenizer_ranks: str | None = None, size: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row for each piece of each row of ``docs`` (``doc_id``, ``text``), placed in a sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset.  A null or empty text is a piece with the end id alone; rows that
    repeat are packed once each; an empty table gives an empty result; other
    columns are ignored.  ``tokenizer_ranks`` is a rank file, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; the file
    of the same name ending in ``.json`` beside it lists the added tokens.
    """
    path = Path(tokenizer_ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    added = added_tokens(path.with_suffix(".json").read_bytes())
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(token_pieces(docs, path.read_bytes(), added, size, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_patterns(histogram, size))
    ranked = with_rank(pieces, ["length"], ["doc_id", "start", "ids_crc32", "doc_tokens"], "_rank", scratch)

    def make():
        # Length and rank in one sortable number: a length has fewer than 2**48 pieces.
        keys = (slots[:, 0] << 48) + slots[:, 1]

        def place(doc_id, start, length, ids_crc32, doc_tokens, rank):
            ranks = np.array(rank, dtype=np.int64)
            at = np.searchsorted(keys, (np.array(length, dtype=np.int64) << 48) + ranks, side="right") - 1
            return {
                "doc_id": doc_id,
                "start": start,
                "length": length,
                "ids_crc32": ids_crc32,
                "doc_tokens": doc_tokens,
                "sequence_id": slots[at, 2] + ranks - slots[at, 1],
                "offset": slots[at, 3],
            }

        return place

    return map_rows(ranked, make, PIECES + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 token ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
