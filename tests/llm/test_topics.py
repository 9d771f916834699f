"""Topics and token weights of whole corpora, on made-up texts."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from ridetime.llm import mixing, packing


def test_topics_are_learned_from_every_document(spark):
    rows = [(i, f"common{i % 8} words{i % 8} only{i}") for i in range(9000)]
    words = mixing.with_words(spark.createDataFrame(rows, "doc_id long, text string"))
    used = {x for r in words.select("_words.buckets").collect() for x in np.frombuffer(r.buckets, "<u2").tolist()}
    centres = mixing.learn_topics(words)
    assert centres.shape[1] == 8
    assert set(np.flatnonzero(centres[:-1].any(axis=1)).tolist()) == used


def test_documents_weigh_as_many_tokens_as_packing_places(spark):
    texts = ["The quick brown fox", "desafortunadamente extraordinariamente\tincomprensible", "没有空格的文字也有很多词", " \n", "", None]
    documents = spark.createDataFrame([(i, t, "a", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.tokens for r in mixing.mix_documents(documents).collect()} == want
    assert want[2] > 3


def test_scarce_values_meet_their_targets_by_copies(spark):
    """Rare sources, languages and topics would need more than all their tokens."""
    sources, topics = {"big": 400, "small": 20, "tiny": 1}, {0: 9, 1: 1}
    langs = {f"l{i}": 1000 if i == 0 else 1 + i % 3 for i in range(203)}
    cells = [(s, l, t, a * b * c) for s, a in sources.items() for l, b in langs.items() for t, c in topics.items()]
    found = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"), 0.5, 0.5).collect()
    held = {tuple(c[:3]): c[3] for c in cells}
    total = sum(held.values())
    assert abs(sum(held[tuple(r)[:3]] * r.expected for r in found) / total - 0.5) < 1e-3
    assert max(r.expected for r in found) > 1
    for place in range(3):
        before: dict = {}
        after: dict = {}
        for r in found:
            key = tuple(r)[:3]
            before[key[place]] = before.get(key[place], 0) + held[key]
            after[key[place]] = after.get(key[place], 0) + held[key] * r.expected
        scale = sum(n**0.5 for n in before.values())
        for value, n in before.items():
            assert abs(after[value] / (0.5 * total) / (n**0.5 / scale) - 1) < 0.01


def test_copies_average_to_what_is_expected(spark):
    rows = [(i, f"word{i} and more", "rare" if i % 50 == 0 else "common", "x") for i in range(3000)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), keep=0.9).collect()
    for source in ("rare", "common"):
        drawn = [(r.copies, r.expected) for r in mixed if r.source == source]
        assert all(abs(n - e) < 1 for n, e in drawn)
        assert abs(sum(n for n, _ in drawn) / sum(e for _, e in drawn) - 1) < 0.15
