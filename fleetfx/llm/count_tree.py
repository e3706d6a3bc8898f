"""R-tree over count vectors, to find sets whose overlap can reach a Jaccard similarity of 3/4.

A set's members are hashed into 1024 groups and the counts by group are its
point.  Two sets share at most the sum of the smaller counts; a tree node
keeps the largest counts below it, so the same sum bounds whole subtrees.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fleetfx._shipping import ship_by_value

ship_by_value(__name__)

# With fewer groups than a sixteenth of a set's size, unrelated sets would pass the bound too.
GROUPS = 1024
_FULL = 255
_LEAF = 16


def group_counts(members: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Point of a set of unsigned 64-bit hashes, with a power of two as the number of groups."""
    group = (members >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    return np.minimum(np.bincount(group, minlength=groups), _FULL).astype(np.uint8)


def packed_counts(members: np.ndarray) -> bytes:
    """The point of a sorted set in few bytes: the steps from each member's group to the next one's.

    A step of 255 has no member at its end.  Sets as large as the point give the counts themselves.
    """
    if len(members) >= GROUPS:
        return b"\1" + group_counts(members).tobytes()
    steps = np.diff((members >> np.uint64(54)).astype(np.int64), prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, 255, np.uint8)
    out[ends - 1] = steps % 255
    return b"\0" + out.tobytes()


def unpacked_counts(packed: bytes) -> np.ndarray:
    """The point that :func:`packed_counts` wrote."""
    steps = np.frombuffer(packed, np.uint8, offset=1)
    if packed[0]:
        return steps
    groups = np.cumsum(steps, dtype=np.int64)[steps != 255]
    return np.minimum(np.bincount(groups, minlength=GROUPS), _FULL).astype(np.uint8)


def similar(shared, total):
    """Whether sets with ``total`` members in sum and ``shared`` in common have a similarity of 3/4 or more."""
    return 7 * shared >= 3 * total


def shared_members(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


class _Forest:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i


def spanning_links(
    points: np.ndarray, sizes: np.ndarray, confirm: Callable[[int, int], bool] = lambda i, j: True
) -> list[tuple[int, int]]:
    """Links that connect all sets whose pairs pass the bound and ``confirm``.

    Pairs that are connected already are not looked at, so a cluster of
    near copies costs little more than its size.  Counts of 255 stand for that
    or more and count as unbounded.
    """
    if (points == _FULL).any():
        points = np.where(points == _FULL, 1 << 24, points.astype(np.int32))
    sizes = sizes.astype(np.int64)
    forest, links = _Forest(len(sizes)), []

    def build(rows: np.ndarray) -> tuple:
        top = points[rows].max(axis=0)
        children = ()
        if len(rows) > _LEAF:
            widest = int(np.argmax(top - points[rows].min(axis=0)))
            rows = rows[np.argsort(points[rows, widest], kind="stable")]
            children = (build(rows[: len(rows) // 2]), build(rows[len(rows) // 2 :]))
        return top, int(sizes[rows].min()), rows, children

    def leaves(a: np.ndarray, b: np.ndarray) -> None:
        bound = np.minimum(points[a][:, None], points[b][None]).sum(axis=2, dtype=np.int64)
        for i, j in np.argwhere(similar(bound, sizes[a][:, None] + sizes[b][None])):
            x, y = int(a[i]), int(b[j])
            if x != y and (p := forest.root(x)) != (q := forest.root(y)) and confirm(x, y):
                forest.parent[p] = q
                links.append((x, y))

    # Near pairs first: a subtree with itself before subtrees with each other.
    whole = build(np.arange(len(sizes)))
    todo = [(whole, whole)]
    while todo:
        a, b = todo.pop()
        if a is not b and not similar(int(np.minimum(a[0], b[0]).sum(dtype=np.int64)), a[1] + b[1]):
            continue
        if a is b and a[3]:
            todo += [(a[3][0], a[3][1]), (a[3][0], a[3][0]), (a[3][1], a[3][1])]
        elif a[3] and (len(a[2]) >= len(b[2]) or not b[3]):
            todo += [(a[3][0], b), (a[3][1], b)]
        elif b[3]:
            todo += [(a, b[3][0]), (a, b[3][1])]
        else:
            leaves(a[2], b[2])
    return links
