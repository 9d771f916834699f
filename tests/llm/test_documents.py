"""Document operators against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from ridetime.llm import language, licenses, minhash, mixing, packing, repeats, toxicity
from ridetime.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, row string, score string, component string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Edited and exact copies, shared passages, repeated rows and ids, nulls,
    empty, short and very long texts."""
    rng = random.Random(2)
    base, passage = words(rng, 150), " ".join(words(rng, 60))
    texts: list[tuple[int | None, str | None]] = []
    for i in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = "é" + str(i)
        texts.append((i, " ".join(copy)))
    texts += [(100 + i, " ".join(words(rng, 80)) + " " + passage + " " + " ".join(words(rng, 10))) for i in range(5)]
    texts += [(200, None), (201, ""), (202, " \n "), (203, "One"), (204, "one"), (205, "a" * 1000), (206, " ".join(words(rng, 9000)))]
    return texts + [texts[0], (0, "another text under an old id"), (None, texts[1][1]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{(i or 0) % 3}" if i else None, None, 0, "x", "y", "z") for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_duplicates_match_brute_force(documents, nothing):
    rows = [(i, shingles(t)) for i, t in corpus()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for (i, s), g in zip(rows, group):
        ids = [j for (j, _), h in zip(rows, group) if h == g and j is not None]
        component = min(ids, default=None) if s else i
        want.append((i, len(s), component, i == component))
    got = minhash.near_duplicates(documents).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert minhash.near_duplicates(nothing).count() == 0
    assert minhash.one_of_each(documents).columns == documents.columns


def test_large_groups_are_cut_into_blocks(documents, monkeypatch):
    want = sorted(map(str, minhash.near_duplicates(documents).drop("component").collect()))
    monkeypatch.setattr(minhash, "GROUP_BLOCK", 7)
    assert sorted(map(str, minhash.near_duplicates(documents).drop("component").collect())) == want


def test_suffix_order_sorts_suffixes():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 30))) for _ in range(60)]
    suffixes = [t[k:] for t in texts for k in range(len(t) + 1)]
    order = suffix_order(texts)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[k] for k in order] == sorted(suffixes)


def test_repeats_match_brute_force(documents, nothing):
    bodies = [(i, (t or "").encode()) for i, t in corpus()]
    seen: dict[bytes, int] = {}
    for _, b in bodies:
        for k in range(len(b) - 199):
            seen[b[k : k + 200]] = seen.get(b[k : k + 200], 0) + 1
    want = []
    for i, b in bodies:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        left = bytes(x for x, g in zip(b, gone) if not g)
        want.append((i, len(b), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(left).hexdigest()))
    got = repeats.without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert repeats.without_repeats(nothing).count() == 0


def test_packing_places_every_token(documents, nothing):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    want = []
    for i, t in corpus():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512)]
    got = packing.pack_documents(documents, file, 512).collect()
    assert sorted(str(tuple(r)[:5]) for r in got) == sorted(map(str, want))
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    # No two pieces of more than half a sequence fit together.
    least = max(-(-sum(r.length for r in got) // 512), sum(r.length > 256 for r in got))
    assert len(sequences) <= least + 2
    assert packing.pack_documents(nothing, file).count() == 0


def test_license_scan(spark):
    notice = "This work is licensed under an open creative commons attribution license"
    rows = [(1, "The MIT License, the mit\nlicense"), (2, None), (3, notice), (4, "mit open license"), (1, "The MIT License, the mit\nlicense")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id: tuple(r)[1:] for r in got}
    assert len(got) == 5
    assert found[1] == (6, 2, 1, 4, "mit", "mit", 1.0)
    assert found[2] == (0, 0, None, None, "", "", 0.0)
    assert found[3][4:6] == ("", "cc-by")
    assert found[4][1] == 0


def test_models_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.where("toxic = predicted").count() >= 0.96 * scored.count()
    assert scored.where("toxic = 1 and predicted = 1").count() >= 0.7 * scored.where("toxic = 1").count()


def test_models_without_labels(documents, nothing):
    model = language.train_language_model(documents)
    assert {r.lang_pred for r in language.identify_languages(documents, model).collect()} == {"und"}
    blank = toxicity.fit_toxicity_model([], np.array([]))
    assert toxicity.score_toxicity(documents, blank).where("score between 0 and 1").count() == len(corpus())
    assert language.identify_languages(nothing, model).count() == 0


def test_mixing_meets_its_targets(spark, documents, nothing):
    cells = [(s, l, t, 1000 * (1 + i)) for i, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in (0, 1))]
    chances = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"), 0.7, 0.3).collect()
    tokens = {c[:3]: c[3] for c in cells}
    for place in range(3):
        before, after = {}, {}
        for r in chances:
            n = tokens[tuple(r)[:3]]
            before[r[place]] = before.get(r[place], 0) + n
            after[r[place]] = after.get(r[place], 0) + n * r.expected
        scale = sum(n**0.7 for n in before.values())
        for value, n in before.items():
            assert after[value] / sum(after.values()) == pytest.approx(n**0.7 / scale, rel=0.01)
    assert mixing.mix_documents(documents).where("sampled is not null").count() == len(corpus())
    assert mixing.mix_documents(nothing).count() == 0
