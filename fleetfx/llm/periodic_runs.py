"""Stretches of text that repeat themselves with a fixed period, and the texts without the repeats.

A run is a stretch of words that repeats at least four times in a row and can't
be made longer.  Periods of 1 to 3 words show by comparing each word with its
neighbours.  Longer ones are found at doubling scales: at scale t, positions
are selected by hashes of the t words from there on, so that equal surroundings
are always selected alike.  Two neighbouring selected positions with the same
2t words propose their distance as a period, and the words themselves then
tell how far it reaches.  Stretches whose period is a quarter of the scale or
less are known by then; no position inside them is selected, which keeps the
selection sparse.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows

ship_by_value(__name__)

REPEATS = 4
# Shorter runs are ordinary emphasis, such as "very very very very".
SHORTEST = 6
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
# Bytes of text searched at once, or one longer text; more would leave the processor's cache.
_TOGETHER = 1 << 19


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * _MIX) ^ b
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place, the latter exclusive, of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in (1, 2, 3):
        begins, ends = _stretches(words[:-period] == words[period:])
        long = ends - begins >= (REPEATS - 1) * period
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            # So long a run of 2 or 3 that has a shorter period has the period 1.
            if period == 1 or words[begin] != words[begin + 1] or words[begin] != words[begin + period - 1]:
                yield begin, end + period - begin, period


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of both are equal; looks little further than that."""
    at, size, most = 0, 64, min(len(a), len(b))
    while at < most:
        differ = np.flatnonzero(a[at : min(at + size, most)] != b[at : min(at + size, most)])
        if len(differ):
            return at + int(differ[0])
        at, size = min(at + size, most), 2 * size
    return most


def _selected(codes: np.ndarray, scale: int, known: list[tuple[int, int, int]]) -> np.ndarray:
    """Positions where the smallest of ``scale + 1`` consecutive codes is the first or the last."""
    codes = codes.copy()
    for begin, length, period in known:
        if REPEATS * period <= scale <= length:
            codes[begin : begin + length - scale + 1] = _NEVER
    least, width = codes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], codes[scale:])
    return np.flatnonzero((least != _NEVER) & ((least == codes[: len(least)]) | (least == codes[scale:])))


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, an array of integers, by start, then period.

    ``longest`` says how long a run can be, where that is less than the array.
    Surroundings are compared by 64-bit hashes and runs by the words, so a run
    can only be missed if two different surroundings have the same hash.
    """
    found = list(_short_periods(words))
    codes = _mixed(words.astype(np.uint64), np.zeros(1, np.uint64))
    scale = 1
    # Codes of ``scale`` words each, doubled with every step.
    while REPEATS * scale <= (longest or len(words)):
        if scale > 2:
            around = _mixed(codes[:-scale], codes[scale:])
            places = _selected(codes, scale, found)
            places = places[places < len(around)]
            places = places[np.argsort(around[places], kind="stable")]
            gaps = np.diff(places)
            near = (np.diff(around[places]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
            pairs = np.stack([gaps[near], places[:-1][near]])
            last, reached = 0, 0
            for period, at in pairs[:, np.lexsort(pairs[::-1])].T.tolist():
                if period == last and at < reached:
                    continue
                after = _agreeing(words[at:], words[at + period :])
                before = _agreeing(words[:at][::-1], words[: at + period][::-1][: at])
                last, reached = period, at + after
                if after + before >= (REPEATS - 1) * period:
                    found.append((at - before, after + before + period, period))
            codes = around
        else:
            codes = _mixed(codes[:-scale], codes[scale:])
        scale *= 2
    return sorted((run for run in found if run[1] >= SHORTEST), key=lambda run: (run[0], run[2]))


def _runs_of_all(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, found in one array of all their words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    joined = np.empty(int(ends[-1]), np.int64)
    for words, end in zip(texts, ends.tolist()):
        joined[end - len(words) - 1 : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # A number of its own after each text ends every run there.
    joined[ends - 1] = -1 - np.arange(len(texts))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, int(sizes.max())):
        text = int(np.searchsorted(ends, start, "right"))
        out[text].append((start - int(ends[text] - sizes[text]), length, period))
    return out


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        repeat = np.zeros(len(words), bool)
        for start, length, period in runs:
            repeat[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~repeat).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and numbered from 0.  ``runs``
    holds (start, length, period) of every stretch of words that has that
    smallest period, repeats it four times or more, has six words or more and
    can't be extended; by start, then period.  ``collapsed`` is the text's words
    with one space between them, without those that repeat the first period of
    a run.  Null, empty and blank texts have no words and an empty ``collapsed``.
    Repeated rows and rows without doc_id give a row each; an empty table gives
    an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))

    def make():
        def search(doc_ids, raw):
            raw = [text or b"" for text in raw]
            # Texts of like length together, so that short ones aren't searched for long periods.
            order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
            sizes = np.cumsum([len(raw[i]) for i in order])
            out = {"doc_id": doc_ids, "n_words": [0] * len(raw), "runs": [[]] * len(raw), "collapsed": [""] * len(raw)}
            for part in np.split(np.array(order), np.flatnonzero(np.diff(sizes // _TOGETHER)) + 1):
                split = [raw[i].split() for i in part]
                for i, words, runs in zip(part, split, _runs_of_all(split)):
                    out["n_words"][i] = len(words)
                    out["runs"][i] = [dict(zip(("start", "length", "period"), run)) for run in runs]
                    out["collapsed"][i] = _collapsed(words, runs).decode("utf-8", "replace")
            return out

        return search

    return map_rows(texts, make, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row of counts and checksums for each row of :func:`collapse_runs`.

    start, length and period are those of the run with most repeats, the first
    and then the shortest period of equals; exponent_milli is its length in
    periods, in thousandths, rounded down.  They are null without a run.
    """
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    # The list is in order of start and period, so the first of equals stays.
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(more(b, a) > 0, b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"),
    )
