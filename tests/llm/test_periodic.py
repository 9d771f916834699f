"""Periodic runs against a search of every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from ridetime.llm import periodic


def all_runs(words: list) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                continue
            length = i + q - start
            if length >= max(24, 3 * q) and not any(words[start : start + length - r] == words[start + r : start + length] for r in range(1, q)):
                out.append((start, length, q))
            start = i + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def repeating_words(rng: random.Random) -> list[str]:
    words: list[str] = []
    kinds = rng.choice([1, 2, 3, 12])
    while len(words) < rng.choice([0, 30, 120, 400]):
        base = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 45))]
        words += (base * 150)[: rng.randrange(1, 160)] if rng.random() < 0.6 else base[: rng.randrange(9)]
        if words and rng.random() < 0.3:
            at = rng.randrange(len(words))
            words += words[at : at + 50]
    return words


def test_runs_match_a_search_of_every_period():
    rng, found = random.Random(2), 0
    for _ in range(600):
        words = repeating_words(rng)
        numbers = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
        runs = [tuple(run) for run in periodic.find_runs(numbers)]
        assert runs == all_runs(words)
        found += len(runs)
    assert found > 300


def test_report_of_odd_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(repeating_words(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "a " * 23, "a\x0b" * 24, "  " * 30, "é b " * 40, "x y\r\n" * 20_000, "a b c " * 10 + "d " * 30]
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)] + [(0, texts[0], "kept", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, best int")
    full = periodic.with_periodic_runs(documents)
    assert full.columns == ["doc_id", "text", "best", "runs", "collapsed"]
    got = periodic.run_report(documents).orderBy("doc_id").collect()
    assert len(got) == len(rows) and got[0] == got[1]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in got[1:]:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2])) if runs else (None,) * 3
        want = (row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None)
        assert tuple(row)[:6] == want
        assert row.runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert row.collapsed_sha256 == sha(" ".join(w for i, w in enumerate(words) if i not in dropped))
    assert periodic.run_report(documents.limit(0)).count() == 0
