"""Periodic runs, near vectors and token alignment on small invented rows, held against plain Python versions."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetfx.llm import near_vectors, periodic_runs
from fleetfx.llm.hot_keys import attach

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            run = words[at : at + length]
            shorter = any(all(run[i] == run[i + p] for i in range(length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


repeated = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=20), st.integers(1, 8)).map(lambda x: x[0] * x[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(repeated, min_size=1, max_size=8).map(lambda parts: sum(parts, [])))
def test_runs_of_any_words(words):
    assert periodic_runs.find_runs(np.array(words)) == plain_runs(words)


# Invented texts: null, empty, blank, long runs, a run inside a run, repeated rows and rows without doc_id.
TEXTS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "a b c " * 5 + "d"), (4, "a b c " * 5 + "d"), (5, "no no no no no"), (6, "no no no no no no yes"),
    (None, "x y " * 4), (7, ("a a a a a a b " * 4) + "end"), (8, " ".join(f"w{i % 300}" for i in range(1500))), (9, "one two three"),
]


def test_collapsed_texts(spark):
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in TEXTS], "doc_id long, text string, n_words int, runs string")
    rows = periodic_runs.collapse_runs(docs).collect()
    expected = Counter()
    for doc_id, text in TEXTS:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in rows) == expected
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def test_run_digests(spark):
    docs = spark.createDataFrame([t for t in TEXTS if t[0] in (4, 7, 9)], "doc_id long, text string").distinct()
    rows = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[4] == (1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("a b c d"))
    # Runs of 6 times "a", the first of which counts, and the whole repeated four times.
    assert rows[7][:5] == (5, 0, 6, 1, 6000)
    assert rows[9] == (0, None, None, None, None, sha(""), sha("one two three"))


def plain_links(rows, threshold):
    """Links and component of each vector, by comparing all pairs."""
    width = max(len(v) for _, v in rows if v)
    usable = {}
    for k, (vec_id, values) in enumerate(rows):
        if vec_id is not None and values and None not in values and np.isfinite(values).all() and any(values):
            x = np.zeros(width)
            x[: len(values)] = values
            usable[k] = x / np.linalg.norm(x)
    linked = {k: [j for j in usable if j != k and usable[j] @ usable[k] >= threshold] for k in usable}
    component = {k: rows[k][0] for k in range(len(rows))}
    for _ in rows:
        component |= {k: min([component[k], *(component[j] for j in linked[k])]) for k in usable}
    return Counter((rows[k][0], len(linked.get(k, ())), component[k]) for k in range(len(rows)))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_near_vectors(spark, monkeypatch, kind):
    # Tiles of 16 vectors of 8 numbers, so that many are compared.
    monkeypatch.setattr(near_vectors, "TILE_BYTES", 1024)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8))
    made = [centres[i % 12] + random.normal(size=8) * random.choice([0, 0.1, 0.3]) for i in range(150)]
    rows = [(i + 10, [float(np.float32(x)) for x in v]) for i, v in enumerate(made)]
    # Invented odd rows: unusable, shorter, scaled and repeated vectors, one row without vec_id.
    first = rows[0][1]
    rows += [(1, None), (2, []), (3, [0.0] * 8), (4, [1.0, None]), (5, [float("nan")] * 8), (6, [float("inf"), 1.0]), (7, [1.0]), (8, [2.0, 0.0])]
    rows += [(9, [2 * x for x in first]), (None, first), (200, first), (200, first)]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], f"vec_id long, embedding array<{kind}>, id int, n_links int")
    found = near_vectors.near_vectors(frame).collect()
    assert Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == plain_links(rows, 0.9)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found if r["vec_id"] is not None)
    assert near_vectors.near_vectors(frame.where("false")).count() == 0
    assert all(r["n_links"] == 0 for r in near_vectors.near_vectors(frame.where("vec_id = 3")).collect())


BYTE_TOKENIZER = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
BYTE_TOKENIZER.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")


def _byte_of_letter():
    """The letters by which the byte-level tokenizer writes the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


BYTES = _byte_of_letter()


def plain_alignment(text):
    """Groups of ids and linked pairs of one text, or None if it has no tokens."""
    if not text:
        return None
    encoding = BYTE_TOKENIZER.encode(" " + text, add_special_tokens=False)
    a = [bytes(BYTES[c] for c in token) for token in encoding.tokens]
    b_ids = PIECES.encode(text)
    b = [bytes([int(PIECES.id_to_piece(i)[3:5], 16)]) if PIECES.is_byte(i) else PIECES.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a) == b"".join(b) == (" " + text).encode():
        return None
    places = lambda ids, tokens: [(i, end - len(t), end) for i, t, end in zip(ids, tokens, accumulate(map(len, tokens)))]
    a, b = places(encoding.ids, a), places(b_ids, b)
    ends = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = [[[], []] for _ in ends]
    for side, tokens in enumerate((a, b)):
        for i, _, end in tokens:
            groups[bisect_left(ends, end)][side].append(str(i))
    return len(a), len(b), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def test_values_of_frequent_keys(spark):
    keys = [b"often"] * 3000 + [b"%d" % i for i in range(1500)] + [None, b"unknown"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, key binary")
    counts = Counter(k for k in keys if k not in (None, b"unknown"))
    values = spark.createDataFrame([(k, n, k.decode()) for k, n in counts.items()], "key binary, n long, value string")
    found = {r["i"]: r["value"] for r in attach(rows, values, "key", "n", len(keys)).collect()}
    assert found == {i: k.decode() if k in counts else None for i, k in enumerate(keys)}
