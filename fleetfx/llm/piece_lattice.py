"""Byte-pair segmentation as a path through a lattice of vocabulary pieces.

A sequence of pieces is the encoding of its text exactly if each two
neighbours are the encoding of theirs.  So segmenting is a best-path search in
which a step scores 0 if two pieces may follow each other and minus infinity if
not, and any stretch of text can be summed up by a matrix of such scores
between the pieces that may cross its two ends.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import sentencepiece

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
# A word and the spaces before it; no piece continues from a letter to a space.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceLattice:
    """Segmentation with the pieces of a SentencePiece byte-pair model."""

    def __init__(self, model: bytes, cached_words: int = 300_000):
        self.processor = processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(len(self.pieces))]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        # The order of merging: the lowest first, the leftmost of equals.
        self.rank = {p: -processor.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if processor.is_byte(i)}
        self.text_of = [p.encode() for p in self.pieces]
        for b, i in self.bytes.items():
            self.text_of[i] = bytes([b])
        self.unknown = processor.unk_id()
        self.longest = max(map(len, self.rank))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.rank):
            raise ValueError("pieces of this model cross word boundaries")
        self.follows = lru_cache(1 << 19)(self._follows)
        self.halves = lru_cache(None)(self._halves)
        self._words: dict[str, bytes] = {}
        self._most = cached_words

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that were merged last into a piece, or None if merging its characters doesn't lead to it.

        Asked for single characters and pieces of the vocabulary only.
        """
        if len(piece) == 1:
            return piece, piece
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == np.inf:
                return None
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _follows(self, a: str, b: str) -> bool:
        """Whether merging the characters of both gives ``a`` and ``b``.

        Merges are undone from the last to the first; the pieces at the seam
        must at no time have been due to merge with each other.
        """
        rank, until_a, until_b = self.rank, np.inf, np.inf
        while True:
            across = rank.get(a + b, np.inf)
            if across < until_a and across <= until_b:
                return False
            made_a, made_b = (rank[x] if len(x) > 1 else -1 for x in (a, b))
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until_a, a = made_a, self.halves(a)[1]
            else:
                until_b, b = made_b, self.halves(b)[0]

    def _best_before(self, text: str, last: dict[int, str | None], end: int) -> str | None:
        """The piece that ends at ``end`` and may follow the one that ``last`` has where it starts."""
        rank = self.rank
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            piece = text[start:end]
            if (piece in rank or end - start == 1) and start in last and self.halves(piece):
                before = last[start]
                if before is None or self.follows(before, piece):
                    return piece
        return None

    def segment(self, text: str) -> list[str]:
        """The path through the whole text, by taking long pieces first and stepping back from dead ends.

        The pieces up to a position are the encoding of that part, so there is
        one way at most to get there and a dead end need not be tried again.
        """
        rank, halves, follows = self.rank, self.halves, self.follows
        out: list[str] = []
        dead: set[int] = set()
        at, size = 0, self.longest
        while at < len(text):
            for end in range(min(at + size, len(text)), at, -1):
                piece = text[at:end]
                if (piece in rank or end - at == 1) and end not in dead and halves(piece) and (not out or follows(out[-1], piece)):
                    out.append(piece)
                    at, size = end, self.longest
                    break
            else:
                dead.add(at)
                size = len(out[-1]) - 1
                at -= len(out.pop())
        return out

    def encode(self, text: str) -> bytes:
        """Ids of text whose spaces are marked, packed as 32-bit integers."""
        out = []
        for match in _WORD.finditer(text):
            word = match[0]
            ids = self._words.get(word)
            if ids is None:
                # The model's own encoder puts a space before what it gets; a word cut by a chunk's start has none.
                found = self.processor.encode(word[1:]) if len(word) > 1 and word[0] == SPACE else [i for p in self.segment(word) for i in self._ids(p)]
                ids = array("i", found).tobytes()
                if len(word) <= 64:
                    if len(self._words) >= self._most:
                        self._words.clear()
                    self._words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]

    def crossing(self, text: str, at: int) -> list[tuple[int, int]]:
        """(start, end) of the pieces that may hold the character before ``at``."""
        return [
            (start, end)
            for start in range(max(0, at - self.longest), at)
            for end in range(at, min(len(text), start + self.longest) + 1)
            if end - start == 1 or (text[start:end] in self.rank and self.halves(text[start:end]))
        ]

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """Best scores from each piece that may cross ``begin`` to each that may cross ``end``.

        ``text`` reaches ``longest`` characters beyond both.  At 0 the only
        state is the start of the text.
        """
        entries = self.crossing(text, begin) if begin else [(0, 0)]
        exits = self.crossing(text, end)
        scores = np.full((len(entries), len(exits)), -np.inf)
        breaks = [m.start() for m in re.finditer(f"(?<=[^{SPACE}]){SPACE}", text)]
        fresh: np.ndarray | None = None
        for row, (start, at) in enumerate(entries):
            inner = [b for b in breaks if at < b and b + self.longest < end]
            reached = self._reach(text, start, at, inner[0] if inner else None, exits)
            if inner:
                # All paths meet at a word boundary, so what follows the last one is found once.
                fresh = self._reach(text, inner[-1], inner[-1], None, exits) if fresh is None else fresh
                scores[row] = fresh if reached[0] == 0 else -np.inf
            else:
                scores[row] = reached
        return scores

    def _reach(self, text: str, start: int, at: int, stop: int | None, exits: list[tuple[int, int]]) -> np.ndarray:
        last: dict[int, str | None] = {at: text[start:at] or None}
        for end in range(at + 1, (stop or max(e for _, e in exits)) + 1):
            if piece := self._best_before(text, last, end):
                last[end] = piece
        if stop:
            return np.array([0.0 if stop in last else -np.inf])
        return np.array([0.0 if (s, e) == (start, at) or (s >= at and s in last and last.get(e) == text[s:e]) else -np.inf for s, e in exits])


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product with sums for products and the maximum for the sum; associative."""
    return (a[:, :, None] + b[None]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state that the best path has at each inner boundary, from products of all matrices before and after it."""
    if len(matrices) == 1:
        return []
    before, after = [matrices[0]], [matrices[-1]]
    for m in matrices[1:-1]:
        before.append(max_plus(before[-1], m))
    for m in matrices[-2:0:-1]:
        after.append(max_plus(m, after[-1]))
    return [int((b.max(axis=0) + a.max(axis=1)).argmax()) for b, a in zip(before, after[::-1])]
