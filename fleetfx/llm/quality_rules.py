"""Quality rules as a short-circuit cascade.

Each rule's cost and rejection rate are estimated on a bounded sample; the
rules then run in order of rejections per second, and a text that one rule
rejects is not shown to the rest.  The order changes the work, never a verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows

ship_by_value(__name__)

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"
_LETTER = re.compile(r"[^\W\d_]")
_UPPER_RUN = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


class Text:
    """A text with measures that are computed when first asked for.

    Words are separated by ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_codes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 5-word windows that occur twice or more."""
        if self.n_words < 6:
            return 0
        codes = self.word_codes
        windows = np.zeros(len(codes) - 4, np.uint64)
        for k in range(5):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - 4 + k]
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) == len(windows):
            return 0
        edges = np.zeros(len(codes) + 1, np.int64)
        starts = np.flatnonzero(counts[which] > 1)
        edges[starts] += 1
        edges[starts + 5] -= 1
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before."""
        return int((self.word_codes[1:] == self.word_codes[:-1]).sum())


Rule = Callable[[Text], bool]

# A text that meets one of these fails whatever the others say.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 10,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
}

RULES: dict[str, Rule] = {
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "word_length": lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words,
    "duplicate_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "stutter": lambda t: 5 * t.n_stutters > t.n_words,
    "shouting": lambda t: 2 * sum(map(len, _UPPER_RUN.findall(t.text))) > max(1, len(_LETTER.findall(t.text))),
    "few_letters": lambda t: 2 * len(_LETTER.findall(t.text)) < t.word_chars,
}


def rule_order(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = 2000) -> list[str]:
    """Rule names by estimated rejections per second, from about ``sample_rows`` rows spread over ``docs``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text")

    def make():
        def measure(texts):
            out = {"rule": [], "seconds": [], "rejected": []}
            for name, rejects in rules.items():
                began, rejected = time.process_time(), 0
                for text in texts:
                    rejected += rejects(Text(text))
                for column, value in zip(out, (name, time.process_time() - began, rejected)):
                    out[column].append(value)
            return out

        return measure

    measured = map_rows(sample, make, "rule string, seconds double, rejected long")
    found = {r["rule"]: r for r in measured.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()}
    gain = {name: found[name]["n"] / (found[name]["s"] + 1e-6) if name in found else 0.0 for name in rules}
    return sorted(rules, key=lambda name: -gain[name])


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(
    docs: DataFrame, base_rules: dict[str, Rule] = BASE_RULES, rules: dict[str, Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): its measures, base_failed and kept.

    A null or empty text has no words and fails the base rules; repeated rows
    give a row each; an empty table gives an empty result; other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = rule_order(texts, rules, sample_rows)

    def make():
        cascade = [rules[name] for name in order]

        def judge(doc_ids, raw):
            items = [Text(text) for text in raw]
            out = {name: [getattr(t, name) for t in items] for name in MEASURES}
            failed = [any(rejects(t) for rejects in base_rules.values()) for t in items]
            kept = [not bad and not any(rejects(t) for rejects in cascade) for bad, t in zip(failed, items)]
            return {"doc_id": doc_ids, **out, "base_failed": failed, "kept": kept}

        return judge

    columns = "".join(f"{name} long, " for name in MEASURES)
    return map_rows(texts, make, f"doc_id long, {columns}base_failed boolean, kept boolean")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
