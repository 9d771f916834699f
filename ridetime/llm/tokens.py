"""Token ids of whole texts, with the ids of recurring words remembered."""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Hashed words whose numbers of tokens each Python worker remembers: 10 bytes each.
COUNTED_WORDS = 1 << 21
#: Words whose ids each Python worker remembers, and the longest of them in
#: bytes: about 200 bytes each.
REMEMBERED_WORDS = 600_000
REMEMBERED_BYTES = 64

#: Rules of tokenizers that keep letters, single digits and other characters
#: apart before they merge bytes.
_APART = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: The parts in which they take a word of lower-case Latin letters (UTF-8, up to
#: U+00FF), digits and ASCII marks without apostrophes.
_PARTS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[0-9]|[!-&(-/:-@\[-`{-~]+")


def _byte_names() -> str:
    """The characters by which such tokenizers name the bytes of those letters."""
    names = [chr(byte) for byte in range(256)]
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    for letter in map(chr, range(0xDF, 0x100)):
        for byte, name in zip(letter.encode(), level.pre_tokenize_str(letter)[0][0]):
            names[byte] = name
    return "".join(names)


_BYTE_NAMES = _byte_names()


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space.

    Such a tokenizer treats the words between spaces independently, so each
    recurring word is encoded only once, and a text's new words together.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {b"": b""}
        rules = json.loads(definition)
        # Where the tokenizer ignores case, words that differ in it share an
        # entry; its control tokens are matched in the text as it is.
        self.ignores_case = '"Lowercase"' in json.dumps(rules.get("normalizer"))
        self.controls = [token["content"].lower().encode() for token in rules.get("added_tokens", [])]
        self.model = self.tokenizer.model if all(rules.get(name) == rule for name, rule in _APART.items()) else None

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        data = text.encode()
        if self.ignores_case and not self.has_control(data):
            data = data.lower()
        words = data.replace(b"\n", b" ").split(b" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            found = self.encode_words([*{word for word, part in zip(words, parts) if part is None}])
            parts = [found[word] if part is None else part for word, part in zip(words, parts)]
            for word, ids in found.items():
                self._remember(word, ids)
        return np.frombuffer(b"".join(parts), "<u4")

    def has_control(self, data: bytes) -> bool:
        """Whether a control token stands in ``data``, in whatever case."""
        lower = data.lower()
        return any(control in lower for control in self.controls)

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of different words. Most are made of a few parts, which recur
        more often than the words and need no rules any more."""
        found = {}
        if self.model and not self.has_control(b" ".join(words)):
            for word in words:
                parts = _PARTS.findall(word)
                if b"".join(parts) == word:
                    found[word] = b"".join([self.known.get(part) or self._merged(part) for part in parts])
        others = [word for word in words if word not in found]
        return found | self._encoded(others) if others else found

    def _merged(self, part: bytes) -> bytes:
        ids = [token.id for token in self.model.tokenize(charmap_decode(part, "strict", _BYTE_NAMES)[0])]
        packed = pack(f"<{len(ids)}I", *ids)
        self._remember(part, packed)
        return packed

    def _remember(self, word: bytes, ids: bytes) -> None:
        if len(self.known) < REMEMBERED_WORDS and len(word) <= REMEMBERED_BYTES:
            self.known[word] = ids

    def _encoded(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of different words, found in one go: a token belongs to the word
        in which it starts."""
        texts = [word.decode() for word in words]
        tokens = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        places = np.array([start for start, _ in tokens.offsets], np.int64)
        starts = np.fromiter(accumulate((len(text) + 1 for text in texts), initial=0), np.int64, len(texts) + 1)
        cuts = (4 * np.searchsorted(places, starts)).tolist()
        ids = np.array(tokens.ids, "<u4").tobytes()
        return {word: ids[a:b] for word, a, b in zip(words, cuts[:-1], cuts[1:])}


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition (the text of its JSON file)."""
    return WordTokenizer(definition)


class TokenCounter:
    """Numbers of tokens of texts, without their ids.

    Words are looked up all at once by 64-bit hashes. Each hash has one place,
    which its latest word takes, so memory is fixed and recurring words stay.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = word_tokenizer(definition)
        self.ignores_case = self.tokenizer.ignores_case
        self.hashes = np.zeros(COUNTED_WORDS, np.uint64)
        self.tokens = np.zeros(COUNTED_WORDS, np.uint16)

    def count(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Tokens of each text of ``data``, which begin and end at ``offsets``.
        Its words have ``starts``, ``ends`` and ``hashes``, which are equal for
        words that differ in case if the tokenizer ignores it."""
        places = (hashes % np.uint64(COUNTED_WORDS)).astype(np.int64)
        tokens = self.tokens[places].astype(np.int64)
        missing = np.flatnonzero(self.hashes[places] != hashes)
        body = data.tobytes()
        if len(missing):
            _, first, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            folded = body.lower() if self.ignores_case else body
            words = [folded[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            ids = self.tokenizer.encode_words(words)
            found = np.array([len(ids[word]) // 4 for word in words])
            tokens[missing] = found[same]
            short = ends[new] - starts[new] <= REMEMBERED_BYTES
            self.hashes[places[new[short]]] = hashes[new[short]]
            self.tokens[places[new[short]]] = found[short]
        before = np.concatenate([[0], np.cumsum(tokens)])[np.searchsorted(starts, offsets)]
        counts = np.diff(before)
        if self.tokenizer.has_control(body):
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                if self.tokenizer.has_control(body[a:b]):
                    counts[i] = len(self.tokenizer.encode(body[a:b].decode()))
        return counts


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """The worker's counter for a definition (the text of its JSON file)."""
    return TokenCounter(definition)
