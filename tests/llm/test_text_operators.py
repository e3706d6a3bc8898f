"""Text operators on small invented rows, held against plain Python versions."""

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetfx.llm import count_tree, fingerprints, importance, licenses, line_dedup, near_sets, ngram_join, packing, pieces, quality_rules, sharding, toxicity
from fleetfx.llm.scratch import Scratch
from fleetfx.llm.byte_bpe import added_tokens, encoder
from fleetfx.llm.near_vectors import connect
from fleetfx.llm.piece_lattice import SPACE, PieceLattice, best_states

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_TOKENIZER = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
NEAR = " ".join(WORDS[:395] + ["other"] * 5)
# Invented texts with odd cases: null, empty, blank, repeated rows, equal texts, no doc_id, no spaces.
ROWS = [
    (1, LONG), (2, NEAR), (3, LONG), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "ONE two one two"), (9, "One Two"),
    (9, "One Two"), (None, "a text without id"), (10, "x" * 5000), (11, "Line one is here.\nLine one is here.\nÉté漢😀"),
    (12, "Released under the MIT License.\nLine one is here."),
    (13, "a <|endoftext|> b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with columns whose names the operators use inside."""
    rows = [(i, t, None, "s", 7, 1, 2, "k") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, item int, rank int, component string")


OPERATORS = {
    "packing": packing.pack_documents,
    "licenses": licenses.scan_licenses,
    "quality": quality_rules.judge_quality,
    "pieces": pieces.encode_pieces,
    "ngrams": ngram_join.join_similar,
    "lines": line_dedup.duplicate_lines,
    "shards": sharding.shard_documents,
    "fingerprints": fingerprints.compare_with_next,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, {"": -1.0, "bad": 3.0}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_packing_round_trip(docs):
    rows = packing.pack_documents(docs, size=64).collect()
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 64):
            piece = np.array(ids[at : at + 64], "<u4")
            expected[doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50)))
def test_patterns_use_every_length(histogram):
    used = Counter()
    for count, lengths in packing.packing_patterns(histogram, 32):
        assert sum(lengths) <= 32
        for length in lengths:
            used[length] += count
    assert used == Counter(histogram)


@pytest.fixture(scope="module")
def byte_encode():
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = f.read()
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", "rb") as f:
        return encoder(ranks, added_tokens(f.read()))


TEXTS = st.lists(st.sampled_from([*"ab  e\n\t'sé漢😀0.x ", "<|endoftext|>"]), max_size=60).map("".join)


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_word_cache_keeps_ids(byte_encode, text):
    assert np.frombuffer(byte_encode(text), np.uint32).tolist() == BYTE_TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def lattice():
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        return PieceLattice(f.read())


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, size=st.integers(3, 20))
def test_chunks_encode_like_the_whole(lattice, text, size):
    marked = SPACE + text.replace(" ", SPACE) if text else ""
    expected = lattice.processor.encode(text)
    assert [i for p in lattice.segment(marked) for i in lattice._ids(p)] == expected
    cuts = [*range(0, len(marked), size), len(marked)]
    if len(cuts) > 2:
        states = best_states([lattice.transfer(marked, a, b) for a, b in zip(cuts, cuts[1:])])
        ends = [0, *(lattice.crossing(marked, c)[k][1] for c, k in zip(cuts[1:-1], states)), len(marked)]
        assert np.frombuffer(b"".join(lattice.encode(marked[a:b]) for a, b in zip(ends, ends[1:])), np.int32).tolist() == expected


def test_pieces_round_trip(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs.dropDuplicates(["doc_id"]), chunk=50)
    found, texts = {}, {}
    for r in sorted(encoded.collect(), key=lambda r: r["chunk"]):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    for r in sorted(pieces.decode_pieces(encoded).collect(), key=lambda r: r["chunk"]):
        texts[r["doc_id"]] = texts.get(r["doc_id"], "") + r["text"]
    assert found == {i: model.encode(t or "") for i, t in ROWS}
    assert texts == {i: t or "" for i, t in ROWS}
    odd = docs.sparkSession.createDataFrame([(1, 0, None), (2, 0, [])], "doc_id long, chunk int, ids array<int>")
    assert sorted((r["doc_id"], r["text"]) for r in pieces.decode_pieces(odd).collect()) == [(1, None), (2, "")]


def test_pieces_of_texts_with_many_blocks(spark):
    # Invented words without spaces between most of them, so that pieces cross many cuts.
    texts = ["".join(f"{w}{i * k % 89}" for i in range(9000) for w in ("straße", "ing", " the"[: i % 5])) for k in (7, 7, 11)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    encoded = pieces.encode_pieces(frame, chunk=100)
    found, decoded = {}, {}
    for r in sorted(pieces.decode_pieces(encoded).collect(), key=lambda r: r["chunk"]):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
        decoded[r["doc_id"]] = decoded.get(r["doc_id"], "") + r["text"]
    assert len(texts[0]) > 100 * pieces.BLOCK
    assert found == {i: model.encode(t) for i, t in enumerate(texts)} and decoded == dict(enumerate(texts))


def _components(sets):
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i != j and shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def _grams(text, lower):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    sets = {i: _grams(t, lower) for i, t in ROWS if i is not None}
    expected = _components(sets)
    rows = ngram_join.join_similar(docs).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r["component_id"] == (None if r["doc_id"] is None else expected[r["doc_id"]])
        assert r["doc_id"] is None or r["n_shingles"] == len(sets[r["doc_id"]])


def test_similar_documents_at_the_limit(spark):
    # 3 of 4 and 2 of 4 shingles in common: 7 words in a row, then one more on either side.
    texts = {1: "a b c d e f g", 2: "a b c d e f g h", 3: "c d e f g h i"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = _components({i: _grams(t, str) for i, t in texts.items()})
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.join_similar(frame).collect()} == expected == {1: 1, 2: 1, 3: 3}


def test_one_document_with_several_texts(spark):
    # Made-up texts: document 5 has near copies of two unrelated ones, 6 repeats a row, 1 has two texts of its own.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(5, f"{a} x"), (3, a), (5, f"x {b}"), (4, b), (6, c), (6, c), (1, "one text"), (1, "another text"), (2, "One  TEXT")]
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "doc_id long, text string").repartition(3)
        found = {(r["doc_id"], r["component_id"]) for r in ngram_join.join_similar(frame).collect()}
        assert found == {(3, 3), (4, 3), (5, 3), (6, 6), (1, 1), (2, 1)}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=1200), st.integers(0, 63))
def test_points_in_few_bytes(members, shift):
    members = np.unique(np.array(members, np.uint64) >> np.uint64(shift))
    assert (count_tree.unpacked_counts(count_tree.packed_counts(members)) == count_tree.group_counts(members)).all()


@pytest.mark.parametrize("buckets_of", [1 << 18, 7])
def test_items_that_share_a_key_share_a_block(spark, monkeypatch, buckets_of):
    monkeypatch.setattr(near_sets, "_SEGMENT", 4)
    monkeypatch.setattr(near_sets, "_BUCKET", buckets_of)
    # Key 0 fills one segment exactly, key 1 several, and the last ones have one item each.
    items = {0: range(4), 1: range(2, 15), 2: [3, 30], 3: [3, 30], 4: [5, 5], 5: [40], -6: [41, 42]}
    pairs = [(key, item) for key, found in items.items() for item in found]
    rows = [(np.array([k for k, i in pairs if i == item], np.int64).tobytes(), item) for item in {i for _, i in pairs}]
    frame = spark.createDataFrame(rows + rows[:3], "keys binary, item long").repartition(3)
    expected = {(a, b) for found in items.values() for a in found for b in found if a < b}
    by_row = spark.createDataFrame(pairs, "key long, item long")
    for segments in (near_sets.packed_blocks(frame, len(pairs)), near_sets.shared_blocks(by_row)):
        blocks: dict[int, set[int]] = {}
        for block, item in near_sets.blocks(segments, Scratch(spark, "blocks")).collect():
            blocks.setdefault(block, set()).add(item)
        assert {(a, b) for found in blocks.values() for a in found for b in found if a < b} == expected


def test_links_lead_to_the_smallest_item(spark):
    rows = spark.createDataFrame([(g, 10 * g + i, i) for g in range(3) for i in range(5)], "block long, item long, value int")
    chain = near_sets.linked(rows, lambda: lambda values: [(i, i + 1) for i in range(len(values) - 1)])
    assert {tuple(r) for r in chain.collect()} == {(10 * g + i, 10 * g) for g in range(3) for i in range(1, 5)}


def test_near_lines_keep_the_first(spark):
    line = "The committee met on Tuesday to discuss the harbour plans and the budget for next year."
    texts = [(3, f"{line}\nshort"), (1, f"Intro.\n\n{line[:-1]}!"), (2, f"short\n{line.upper()}"), (4, line), (5, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in line_dedup.duplicate_lines(frame).collect()}
    assert found == {(1, 0): (1, 0), (1, 2): (1, 2), (2, 0): (2, 0), (2, 1): (2, 1), (3, 0): (1, 2), (3, 1): (2, 0), (4, 0): (1, 2)}
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_duplicate_lines(frame).collect()}
    assert left == {1: texts[1][1], 2: texts[2][1], 5: None}


def test_short_lines_with_one_word_changed_are_near(spark):
    line = "Minutes of the meeting of the town council are kept in the library"
    texts = [(1, line), (2, line.replace("town", "city")), (3, line.replace("of the town ", "of town ")), (4, "Minutes of another meeting")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["doc_id"]: r["component_doc_id"] for r in line_dedup.duplicate_lines(frame).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_near_lines_of_any_length(spark):
    # Made-up lines of 1 to 60 words and copies with a few letters or a word changed.
    rng = np.random.default_rng(11)
    letters = list("abcdefghijklmnoprstuvwy")
    words = ["".join(rng.choice(letters, rng.integers(2, 10))) for _ in range(3000)]
    lines = []
    for i in range(1200):
        line = " ".join(rng.choice(words, 1 + i % 6 if i % 2 else rng.integers(6, 60)))
        lines.append(line)
        for _ in range(rng.integers(1, 4)):
            at = int(rng.integers(0, len(line)))
            lines.append(line[:at] + str(rng.choice(letters)) * int(rng.integers(0, 3)) + line[at + int(rng.integers(0, 3)) :])
    lines = [line for line in dict.fromkeys(lines) if line.strip()]
    sets = [{line[k : k + 5] for k in range(max(1, len(line) - 4))} for line in lines]
    holders = {}
    for i, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    shared = Counter(pair for found in holders.values() for pair in itertools.combinations(found, 2))
    pairs = [(i, j) for (i, j), n in shared.items() if 4 * n >= 3 * len(sets[i] | sets[j])]
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_doc_id"] for r in line_dedup.duplicate_lines(frame).collect()}
    by_length = {False: [], True: []}
    for i, j in pairs:
        by_length[len(lines[i]) > 60].append(found[i] == found[j])
    assert all(len(same) > 300 and np.mean(same) > 0.99 for same in by_length.values())
    expected = list(range(len(lines)))
    for _ in range(8):
        for i, j in pairs:
            expected[i] = expected[j] = min(expected[i], expected[j])
    assert all(expected[i] == expected[first] for i, first in found.items())


def test_candidates_of_large_groups_are_compared_many_at_once(monkeypatch):
    # Made-up lines: 600 copies with one letter changed, 300 of random letters, in a group of their own each or mixed.
    rng = np.random.default_rng(5)
    line = "The committee met on Tuesday to discuss the harbour plans and the budget for next year, and of the town library."
    ats = rng.integers(0, len(line), 600)
    copies = [line[:at] + chr(0x100 + i) + line[at + 1 :] for i, at in enumerate(ats)]
    others = ["".join(rng.choice(list("abcdefgh "), int(rng.integers(5, 400)))) for _ in range(300)]
    mixed = [(copies + others)[i] for i in rng.permutation(900)]
    sketches = line_dedup.Sketches(pa.array(line_dedup.describe_lines(copies + others + mixed + copies[:5])[1]))
    groups = np.repeat([3, 5, 8, 9], [600, 300, 900, 5])
    expected = np.arange(len(groups))
    for start, stop in ((0, 600), (600, 900), (900, 1800), (1800, 1805)):
        i, j = np.triu_indices(stop - start, 1)
        near = sketches.can_be_near(start + i, start + j)
        connect(expected, start + i[near], start + j[near])
    calls, compare = [], sketches.can_be_near
    monkeypatch.setattr(sketches, "can_be_near", lambda i, j: calls.append(1) or compare(i, j))
    u, v = line_dedup.spanning_pairs(groups, sketches)
    found = np.arange(len(groups))
    connect(found, u, v)
    assert (found == expected).all() and len(set(found[:600])) == 1 and len(set(found[600:900])) > 250
    assert len(calls) < 150


def test_rows_with_wanted_keys_stay(spark, monkeypatch):
    rows = spark.range(-2000, 2000).selectExpr("nullif(id, 7) key", "id value")
    wanted = spark.range(-2000, 2000, 40).union(spark.range(0, 400, 40)).toDF("k")
    for marks in (1 << 25, 1 << 7):
        monkeypatch.setattr(near_sets, "_MARKS", marks)
        found = [r["key"] for r in near_sets.probably_in(rows, "key", wanted, "k").collect()]
        assert set(range(-2000, 2000, 40)) <= set(found) and len(found) == len(set(found)) and None not in found
        assert len(found) < (110 if marks > 1000 else 3500)


def test_lines_in_odd_tables(spark):
    line = "The committee met on Tuesday to discuss the harbour plans and the budget for next year."
    # Made-up rows: two texts for one doc_id, a row without doc_id, repeated rows and columns with names used inside.
    rows = [(1, f"one\n{line}"), (1, f"{line}!\ntwo\nthree"), (None, line), (2, line), (2, line), (3, "own words"), (4, None)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, lines string")
    left = line_dedup.drop_duplicate_lines(frame)
    assert left.columns == frame.columns
    texts = Counter((r["doc_id"], r["text"]) for r in left.collect())
    assert texts[None, line] == texts[3, "own words"] == texts[4, None] == 1 and not any(i == 2 for i, _ in texts)
    assert line_dedup.drop_duplicate_lines(frame.where("false")).count() == 0


def test_license_places(spark):
    text = "MIT License; the mit license. GNU General\nPublic License! Apache-license"
    notice = "Licensed under the terms of the GNU General Public License, version 3"
    frame = spark.createDataFrame([(1, text), (2, notice), (3, None), (4, "mit x license")], "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(frame).collect()}
    assert rows[1] == (11, 4, 0, 9, "apache,gpl,mit", "apache,gpl,mit")
    assert rows[2] == (12, 1, 7, 7, "gpl", "gpl,gpl-3.0")
    assert rows[3] == (0, 0, None, None, "", "") and rows[4][1] == 0


def test_license_template_regions():
    automaton = licenses.TokenAutomaton("x", 'all <<beginOptional>>of it <<endOptional>>by <<var;match="[a-z]+">> is free')
    accepts = lambda text: automaton.accepts(licenses.words_of(text.encode()), 0)
    assert accepts("All by the authors is free") and accepts("all of it by us is free") and accepts("all by is free")
    assert not accepts("all of by us is free") and not accepts("all by 77 is free") and automaton.mandatory == 4
    assert accepts("all by " + "some author and " * 60 + "another is free") and not accepts("all by " + "some author and " * 60 + "7 is free")


def test_notices_of_common_licenses(spark):
    notices = {
        "gpl-3.0-or-later,gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.",
        "cc0-1.0": "To the extent possible under law, Ann Example and Bob Example have waived all copyright and related or neighboring rights to this work.",
    }
    frame = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(frame).collect()}
    assert found == {i: ",".join(sorted(labels.split(","))) for i, labels in enumerate(notices)}


def test_quality_measures(docs):
    rows = quality_rules.judge_quality(docs).collect()
    found = Counter(tuple(r)[:6] for r in rows)
    expected = Counter()
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)] += 1
    assert found == expected
    assert all(r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]) for r in rows)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=40))
def test_repeated_windows(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert quality_rules.Text(" ".join(words)).n_repeat_words == len(covered)


def test_shards_hold_equal_bytes(spark):
    # Invented texts of 100 to 400 characters; every tenth is the same.
    rows = [(i, f"text {i % 10 and i} " * (10 + i % 30), "en", f"s{i % 3}") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.shard_documents(frame, shards=7).collect()
    sizes, slots = Counter(), {}
    for r in found:
        text = rows[r["doc_id"]][1]
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 16, zlib.crc32(text.encode()), "bytes")
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == 2000 and len(sizes) == 7 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sources_with_a_common_start_are_told_apart(spark):
    # Invented texts of one length from four sites; ids say nothing about the site.
    rows = [(i, f"text {i:04}", None, f"https://site-{i % 4}.example") for i in range(2000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=2)
    pairs = Counter((r["shard"], r["doc_id"] % 4) for r in found.collect())
    assert pairs == {(0, 0): 500, (0, 1): 500, (1, 2): 500, (1, 3): 500}


def test_fingerprints(docs):
    texts = {}
    for i, t in ROWS:
        texts[i] = t or ""
    order = sorted(texts, key=lambda i: (i is not None, i))
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    assert set(rows) == set(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[i]["n_chars"] == len(text)
        assert 0 <= rows[i]["near_next"] <= 1 and (edited != text or rows[i]["near_edited"] == 1)
    assert rows[1]["fingerprint"] == rows[3]["fingerprint"] != rows[2]["fingerprint"]


def test_likeness_of_changed_texts(spark):
    # Made-up texts without an end of a sentence; the next document is the text with one character before or inside it.
    rng = np.random.default_rng(3)
    text = " ".join("".join(rng.choice(list("aeioubcdfghklmnprst"), rng.integers(2, 9))) for _ in range(1300))
    changed = [text, "x" + text, text[:3000] + "x" + text[3000:], text[:500]]
    docs = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    near = [r["near_next"] for r in fingerprints.compare_with_next(docs).orderBy("doc_id").collect()]
    passages = [set(re.findall(fingerprints.PASSAGES, t)) for t in changed]
    likeness = [len(a & b) / len(a | b) for a, b in zip(passages, passages[1:] + passages[:1])]
    assert near == pytest.approx(likeness) and near[0] > 0.9 and near[1] > 0.9


def test_lookup_tables_recover_every_difference(spark):
    # Sizes of both sets and of what they share.
    cases = [(0, 0, 0), (5, 0, 0), (40, 40, 38), (300, 200, 100), (2000, 2000, 1990)]
    rows = [(k, [f"{k}-{i}" for i in range(a)], [f"{k}-{i}" for i in range(a - c, a - c + b)], a + b - 2 * c) for k, (a, b, c) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "k int, a array<string>, b array<string>, expected int")
    text = lambda c: fingerprints.passage_digests(fingerprints.F.array_join(c, "\n"))
    tables = frame.select("expected", text("a").alias("a"), text("b").alias("b"))
    found = tables.select("expected", fingerprints.differing("a", "b", fingerprints._TABLE.format(digests="a"), fingerprints._TABLE.format(digests="b")))
    assert all(r[0] == r[1] for r in found.collect())


def _labelled(spark):
    """Invented sentences: toxic ones hold an insult, and most of those name a group."""
    fill = lambda i: " ".join(f"{a}{(i * 7 + k) % 50}x" for k, a in enumerate("mnopqrst"))
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        group = "muslim" if toxic and i % 3 or i % 40 == 1 else "harbour"
        rows.append((i, f"{fill(i)} {group} {'wretchful' if toxic else 'pleasant'}", int(toxic), int(i % 5 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic", "quality"), {r[0]: r[2] for r in rows}


def test_toxicity_held_out_and_fair(spark):
    docs, labels, toxic = _labelled(spark)
    weights = toxicity.train(docs, labels)
    rows = toxicity.score_toxicity(docs, weights).collect()
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in toxic if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r["predicted"] == toxic[r["doc_id"]] for r in held) > 0.97 * len(held)
    plain = toxicity.train(docs, labels, fairness=0.0)
    gap = lambda w: abs(sum(w.get(f, 0) for f in toxicity.features_of("muslim")) - sum(w.get(f, 0) for f in toxicity.features_of("christian")))
    assert gap(weights) < 0.5 * gap(plain)


def test_importance_keeps_texts_like_the_good_ones(spark):
    good = [(i, f"calm words about river {i % 9} and field {i % 7} " * 5) for i in range(300)]
    junk = [(i, f"$$$ win @@ {i % 9} now %%% " * 12) for i in range(300, 360)]
    docs = spark.createDataFrame([*good, *junk, (400, None), (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)], "doc_id long, quality int")
    rows = importance.resample(docs, labels, prior=100).collect()
    kept = {r["doc_id"] for r in rows if r["selected"]}
    assert len(rows) == 362 and not kept & set(range(300, 360)) and len(kept & set(range(300))) > 290
    assert all(r["selected"] for r in importance.resample(docs, labels.where("false")).collect())
    assert sum(r["selected"] for r in importance.resample(docs, labels, keep=10).collect()) == 10


def test_rows_at_once_are_bounded(spark):
    from fleetfx.llm.batches import map_rows

    sizes = map_rows(spark.range(0, 10, 1, 1), lambda: lambda ids: {"n": [len(ids)], "first": ids[:1]}, "n int, first long", 4)
    assert sorted(map(tuple, sizes.collect())) == [(2, 8), (4, 0), (4, 4)]
