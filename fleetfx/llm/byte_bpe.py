"""Byte-pair token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import tiktoken

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between white space belongs to one run of it, so words can't be cut there.
_RUN = re.compile(r"\s (?:\s|\Z)")
_PART = 1 << 20


def _parts(text: str) -> Iterator[str]:
    """Cut a long text before spaces that stand between two other characters."""
    start = 0
    at = text.find(" ", _PART)
    while at > 0:
        if not text[at - 1].isspace() and not text[at + 1 : at + 2].isspace() and at + 1 < len(text):
            yield text[start:at]
            start, at = at, at + _PART
        at = text.find(" ", at + 1)
    yield text[start:]


class _Words(dict):
    """Ids of a word with the space before it, as packed 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


def added_tokens(tokenizer_json: bytes) -> dict[str, int]:
    """Ids of the strings that a tokenizer file sets apart from its merges, such as end-of-text markers."""
    found = json.loads(tokenizer_json)["added_tokens"]
    for token in found:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in found}


def token_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Bytes and id of each token of a rank file, which has a base64 token and an id in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


def encoder(rank_lines: bytes, added: dict[str, int], cached_words: int = 400_000) -> Callable[[str], bytes]:
    """A function from text to its ids, packed as little-endian unsigned 32-bit integers.

    ``rank_lines`` is the content of a rank file.  Each string of ``added`` has its id wherever it stands in a text,
    and the text on either side is encoded by itself.
    """
    from array import array

    model = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(rank_lines), special_tokens={})

    def pack(text: str) -> bytes:
        return array("I", model.encode_ordinary(text)).tobytes()

    words = _Words(pack, cached_words)

    def encode_plain(text: str) -> bytes:
        out = []
        for part in _parts(text):
            if _RUN.search(part):
                out.append(pack(part))
            else:
                head, *rest = part.split(" ")
                out.append(pack(head))
                out.extend(map(words.__getitem__, rest))
        return b"".join(out)

    if not added:
        return encode_plain
    # Of two that start at the same place, the longer one counts.
    marker = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
    marker_ids = {token: array("I", [i]).tobytes() for token, i in added.items()}

    def encode(text: str) -> bytes:
        # Every second part is a marker.
        parts = marker.split(text)
        return b"".join(marker_ids[part] if k % 2 else encode_plain(part) for k, part in enumerate(parts))

    return encode
