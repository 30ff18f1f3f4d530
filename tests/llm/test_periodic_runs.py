"""Runs against a version that tries every start and period."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsmith.llm.periodic_runs import find_runs, periodic_runs, run_report


def brute_runs(words, shortest):
    """Every longest stretch with period q, kept if no smaller period fits it."""
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - start + q
                if i - start >= q and length >= shortest:
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def brute_rest(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=500, deadline=None)
@given(
    blocks=st.lists(st.tuples(st.text(alphabet="ab", min_size=1, max_size=9), st.integers(1, 6)), max_size=6),
    shortest=st.sampled_from([2, 12]),
)
def test_runs_equal_brute_force(blocks, shortest):
    words = list("".join(block * times for block, times in blocks))
    numbers = np.array([ord(w) for w in words], np.int64)
    assert [tuple(r) for r in find_runs(numbers, shortest).tolist()] == brute_runs(words, shortest)


def test_documents(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a " * 50_000, "x y z " * 9 + "end", "once more " * 12, "a\tb\x0bc\n" * 4 + "d"]
    for _ in range(60):
        unit = [str(w) for w in rng.integers(0, 3, rng.integers(1, 40))]
        texts.append(" ".join([*map(str, rng.integers(0, 3, 30)), *unit * int(rng.integers(1, 5)), *map(str, rng.integers(0, 3, 9))]))
    texts += texts[-2:]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 50_000, 1)] if i == 4 else brute_runs(words, 12)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == brute_rest(words, runs)
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        got = digests[i]
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(rows[i].collapsed.encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
