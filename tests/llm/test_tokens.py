"""Ids and numbers of tokens against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridetime.llm import mixing, packing, tokens

PIECES = [*"aábßÉÿ÷×²٣7…—«.,!(_<|>'", "'s", "e\u0301", "\u0301", "the", "tion", "Don't", "没有", "<|endoftext|>", "<|StartOfText|>"]
SPACES = [" ", " ", "\n", "\t", "\r\n", "\u00a0", "\u2003"]


def definition() -> str:
    with open(packing.default_tokenizer_file(), encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(SPACES if rng.random() < 0.25 else PIECES) for _ in range(rng.randrange(40))) for _ in range(3000)]


def test_ids_and_counts_are_those_of_the_tokenizer(monkeypatch):
    # So few places that words replace each other all the time.
    monkeypatch.setattr(tokens, "COUNTED_WORDS", 64)
    whole, words, counter = Tokenizer.from_str(definition()), tokens.WordTokenizer(definition()), tokens.TokenCounter(definition())
    texts = odd_texts()
    want = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert [words.encode(text).tolist() for text in texts] == want
    for _ in range(2):
        assert mixing._word_counts(pa.array(texts), counter).field("tokens").to_pylist() == [len(ids) for ids in want]


def test_words_of_known_parts_need_no_rules(monkeypatch):
    """Splitting and normalising costs far more than merging the bytes of a word."""
    words, ruled = tokens.WordTokenizer(definition()), []
    encoded = words._encoded
    monkeypatch.setattr(words, "_encoded", lambda new: ruled.extend(new) or encoded(new))
    ids = words.encode("Überall (unheard-of) wörds, 42 «quoted» don't!")
    assert set(ruled) == {"Überall".encode(), "«quoted»".encode(), b"don't!"}
    assert np.array_equal(ids, words.encode("Überall (unheard-of) wörds, 42 «quoted» don't!"))
