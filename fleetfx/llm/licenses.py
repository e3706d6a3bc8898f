"""License scan: templates compiled into token automata and run over whole texts.

A template's mandatory words must follow each other exactly; optional regions
may be missing and replaceable regions may hold other words.  An automaton
starts only at words that can begin its template, so texts without such words
cost one pass over their words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx._shipping import ship_by_value
from fleetfx.llm.batches import map_rows
from fleetfx.llm.license_templates import NOTICES, PHRASES

ship_by_value(__name__)

# Bytes of letters, digits and anything beyond ASCII, after lower-casing A-Z.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r'<<(beginOptional|endOptional|var)(?:;[^>]*?match="([^"]*)")?[^>]*>>')


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


@dataclass
class _State:
    words: dict[bytes, int] = field(default_factory=dict)
    variable: list[tuple[re.Pattern, int]] = field(default_factory=list)
    free: list[int] = field(default_factory=list)


class TokenAutomaton:
    """Accepts word sequences that follow one template.

    ``mandatory`` counts the words outside optional and replaceable regions.
    A template must begin with words, optional or not.
    """

    def __init__(self, label: str, template: str):
        self.label, self.mandatory = label, 0
        self.states = [_State()]
        opened: list[int] = []
        at = 0
        for mark in _MARKUP.finditer(template):
            self._add_words(template[at : mark.start()], not opened)
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.states) - 1)
            elif mark[1] == "endOptional":
                self._step()
                self.states[opened.pop()].free.append(len(self.states) - 1)
            else:
                self._add_variable(re.compile((mark[2] or ".+").encode()))
        self._add_words(template[at:], not opened)
        self._closed = [self._closure(i) for i in range(len(self.states))]
        if any(self.states[i].variable for i in self._closed[0]) or len(self.states) - 1 in self._closed[0]:
            raise ValueError(f"the template of {label} must begin with words")
        self.first_words = {w for i in self._closed[0] for w in self.states[i].words}

    def _step(self) -> None:
        """A new last state, reached from the one before without a word."""
        self.states.append(_State())
        self.states[-2].free.append(len(self.states) - 1)

    def _add_words(self, text: str, mandatory: bool) -> None:
        for word in words_of(text.encode()):
            self.states[-1].words[word] = len(self.states)
            self.states.append(_State())
            self.mandatory += mandatory

    def _add_variable(self, pattern: re.Pattern) -> None:
        # One state that any number of matching words lead back to.
        self._step()
        self.states[-1].variable.append((pattern, len(self.states) - 1))
        self._step()

    def _closure(self, state: int) -> frozenset[int]:
        seen, todo = {state}, [state]
        while todo:
            for i in self.states[todo.pop()].free:
                if i not in seen:
                    seen.add(i)
                    todo.append(i)
        return frozenset(seen)

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording begins at ``words[start]``."""
        now, last = self._closed[0], len(self.states) - 1
        for i in range(start, len(words)):
            after: set[int] = set()
            for s in now:
                state = self.states[s]
                if words[i] in state.words:
                    after |= self._closed[state.words[words[i]]]
                for pattern, target in state.variable:
                    if pattern.fullmatch(words[i]):
                        after |= self._closed[target]
            if last in after:
                return True
            if not after:
                return False
            now = after
        return False


SCAN = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with the licenses its text names.

    n_base counts the places where a phrase of ``phrases`` stands, first_word
    and last_word are the smallest and largest of them, in words from 0 (null
    without any).  ``labels`` joins the labels of phrases and of accepted
    notices.  ``score`` is m / (m + 1) for the m mandatory words of the longest
    accepted template, 0 without any.  A null text counts as empty; repeated
    rows give a row each; other columns are ignored.
    """

    def make():
        base = [TokenAutomaton(label, text) for label, text in phrases.items()]
        more = [TokenAutomaton(label, text) for label, text in notices]
        starts: dict[bytes, list[tuple[bool, TokenAutomaton]]] = {}
        for is_base, automata in ((True, base), (False, more)):
            for automaton in automata:
                for word in automaton.first_words:
                    starts.setdefault(word, []).append((is_base, automaton))

        def one(text: bytes | None) -> tuple:
            words = words_of(text or b"")
            places, base_labels, labels, longest = [], set(), set(), 0
            for i in [i for i, word in enumerate(words) if word in starts]:
                for is_base, automaton in starts[words[i]]:
                    if (is_base or automaton.label not in labels or automaton.mandatory > longest) and automaton.accepts(words, i):
                        if is_base:
                            places.append(i)
                            base_labels.add(automaton.label)
                        labels.add(automaton.label)
                        longest = max(longest, automaton.mandatory)
            first, last = (min(places), max(places)) if places else (None, None)
            joined = ",".join(sorted(base_labels)), ",".join(sorted(labels))
            return len(words), len(places), first, last, *joined, longest / (longest + 1)

        names = [part.split()[0] for part in SCAN.split(", ")]

        def scan(doc_ids, texts):
            rows = [one(text) for text in texts]
            return dict(zip(names, [doc_ids, *zip(*rows)]))

        return scan

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")), make, SCAN)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License families and notices named in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
