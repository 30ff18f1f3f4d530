"""Name similarity: the 0-100 ratio of the longest common subsequence.

score(a, b) = round_half_even(200 * LCS(a, b) / (len(a) + len(b))), lengths in code points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The scorer travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Names whose letters are looked up by place at a time, and pairs that are scored at a time, about.
NAMES_AT_ONCE, PAIRS_AT_ONCE = 1024, 1 << 15
#: Letters are looked up by their code point modulo this number.
LETTER_CLASSES = 96
#: Names are grouped by how many letters they have of each of so many kinds.
LETTER_KINDS = 5


def lcs_length_of(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the positions of ``a``
    (Allison and Dix 1986; Hyyro 2004): one pass over ``b`` with integer bit operations."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def score_of(a: str, b: str) -> int:
    """The similarity score of two normalized names (Python, for small checks)."""
    total = len(a) + len(b)
    return 0 if total == 0 else round(200 * lcs_length_of(a, b) / total)


def _letters(names: list[str]) -> np.ndarray:
    """Code points of names of one length, a row each."""
    return np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(names), -1)


def _signatures(letters: np.ndarray) -> np.ndarray:
    """64 bits per name, of which each letter flips one. A letter's second occurrence flips another bit
    than its first, so two names differ in at most as many bits as they have letters without a partner."""
    letters, places = np.sort(letters, axis=1).astype(np.uint64), np.arange(letters.shape[1])
    begins = np.ones(letters.shape, bool)
    begins[:, 1:] = letters[:, 1:] != letters[:, :-1]
    occurrence = places - np.maximum.accumulate(np.where(begins, places, 0), axis=1)
    numbered = letters + (occurrence.astype(np.uint64) << np.uint64(21))
    return np.bitwise_xor.reduce(np.uint64(1) << (numbered * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)), axis=1)


def _groups(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names with as many letters of each kind stand together in the order given first. Then come the groups'
    sizes and, a column per group, their letters of each kind."""
    kinds = np.stack([np.count_nonzero(letters % LETTER_KINDS == kind, axis=1) for kind in range(LETTER_KINDS)])
    order = np.lexsort(kinds)
    kinds = kinds[:, order]
    begins = np.flatnonzero(np.append(True, (kinds[:, 1:] != kinds[:, :-1]).any(axis=0)))
    return order, np.diff(begins, append=len(order)), kinds[:, begins].astype(np.int32)


def _places(classes: np.ndarray) -> np.ndarray:
    """Per name and letter class the places that hold it, as bits of one or more 64-bit words."""
    count, length = classes.shape
    places = np.zeros((-(-length // 64), count, LETTER_CLASSES), np.uint64)
    for i in range(length):
        places[i // 64, np.arange(count), classes[:, i]] |= np.uint64(1 << i % 64)
    return places


def _lcs_bounds(places: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """``lcs_length_of`` for many pairs at once. Letters of one class count as equal, so the result may be
    too high but never too low."""
    free = np.full((len(places), len(rows)), ~np.uint64(0))
    tables, first = places.reshape(len(places), -1), rows * LETTER_CLASSES
    for letter in np.ascontiguousarray(classes.T):
        held, carry = first + letter, np.False_
        for before, table in zip(free, tables):
            common = table[held]
            common &= before
            total = before + common
            if len(tables) > 1:
                total += carry
                carry = (total < before) | (carry & (total == before))
            before ^= common
            before |= total
    return np.bitwise_count(~free).sum(axis=0, dtype=np.int64)


def similar_names(
    left: list[str], right: list[str], threshold: int, closest: bool = False
) -> Iterator[list[tuple[str, str, int]]]:
    """Every (a, b, score) with a score of at least ``threshold``, a few at a time. All names of ``left``
    have one length, and so do those of ``right``; neither is empty. With ``closest``, only the best b of
    each a is given, and of equally good ones the first in ``right``."""
    total = len(left[0]) + len(right[0])
    needed = min_lcs_for(threshold, total)
    letters, others = _letters(left), _letters(right)
    order, sizes, kinds = _groups(letters)
    left, letters, group_of = [left[i] for i in order.tolist()], letters[order], np.repeat(np.arange(len(sizes)), sizes)
    other_order, other_sizes, other_kinds = _groups(others)
    signatures, other_signatures = _signatures(letters), _signatures(others)[other_order]
    classes, other_classes = letters % LETTER_CLASSES, others % LETTER_CLASSES
    alphabet = np.union1d(letters, others)
    exact = len(np.unique(alphabet % LETTER_CLASSES)) == len(alphabet)

    def scored(places: np.ndarray, start: int, found: list[tuple[int, np.ndarray]]) -> list[tuple[str, str, int]]:
        rows = np.repeat([row for row, _ in found], [len(near) for _, near in found])
        near = np.concatenate([near for _, near in found])
        lcs = _lcs_bounds(places, rows - start, other_classes[near])
        kept = np.flatnonzero(lcs >= needed)
        if not exact:
            lcs[kept] = [lcs_length_of(left[i], right[j]) for i, j in zip(rows[kept].tolist(), near[kept].tolist())]
            kept = kept[lcs[kept] >= needed]
        scores = np.rint(200 * lcs / total).astype(np.int64)
        if closest:
            kept = kept[np.lexsort((near[kept], -scores[kept], rows[kept]))]
            kept = kept[np.unique(rows[kept], return_index=True)[1]]
        return [(left[i], right[j], n) for i, j, n in zip(rows[kept].tolist(), near[kept].tolist(), scores[kept].tolist())]

    group = -1
    for start in range(0, len(left), NAMES_AT_ONCE):
        places, found, held = _places(classes[start : start + NAMES_AT_ONCE]), [], 0
        for row in range(start, min(start + NAMES_AT_ONCE, len(left))):
            if group != group_of[row]:
                group = group_of[row]
                # Letters of a name beyond those that the other has of their kind are without a partner.
                alone = sum(np.maximum(own - other, 0) for own, other in zip(kinds[:, group], other_kinds))
                likely = np.flatnonzero(np.repeat(alone <= letters.shape[1] - needed, other_sizes))
                likely_signatures = other_signatures[likely]
            near = np.flatnonzero(np.bitwise_count(likely_signatures ^ signatures[row]) <= total - 2 * needed)
            near = other_order[likely[near]]
            if len(near):
                found.append((row, near))
                held += len(near)
            if held >= PAIRS_AT_ONCE:
                yield scored(places, start, found)
                found, held = [], 0
        if found:
            yield scored(places, start, found)


def min_lcs_for(threshold: int, total_length: int) -> int:
    """The smallest LCS length whose score reaches ``threshold`` for this total length."""
    scaled = (2 * threshold - 1) * total_length
    return scaled // 400 + 1 if threshold % 2 else -(-scaled // 400)


def min_lcs_column(threshold: int, total_length: Column) -> Column:
    scaled = F.lit(2 * threshold - 1).cast("long") * total_length.cast("long")
    if threshold % 2:
        return F.floor(scaled / F.lit(400)).cast("long") + F.lit(1)
    return F.ceil(scaled / F.lit(400)).cast("long")
