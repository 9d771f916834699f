"""Repeated strings around a sentence that very many documents share, on made-up texts."""

from __future__ import annotations

import random

from ridetime.llm import repeats


def test_a_string_compared_in_several_tasks_does_not_match_itself(spark, monkeypatch):
    rng = random.Random(4)

    def letters(n: int) -> str:
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))

    # Each text shares 195 bytes with some others on either side, and 200 with none.
    sentence, before, after = letters(180), [letters(14) for _ in range(7)], [letters(14) for _ in range(7)]
    texts = [letters(150) + chr(65 + j) + b + sentence + a + chr(65 + i) + letters(150) for i, b in enumerate(before) for j, a in enumerate(after)]
    assert len({t[k : k + 200] for t in texts for k in range(len(t) - 199)}) == sum(len(t) - 199 for t in texts)
    # One true copy of a longer passage must still be found.
    texts += [letters(40) + texts[0][100:330] + letters(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "GROUP_BLOCK", 4)
    removed = {r.doc_id: r.n_removed for r in repeats.without_repeats(documents).collect() if r.n_removed}
    assert set(removed) == {0, len(texts) - 1}
    assert all(230 <= n < 240 for n in removed.values())
