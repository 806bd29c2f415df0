"""Token ids of whole texts from a tokenizer file, each distinct word encoded once.

Byte-pair merges of a tokenizer with word ends never cross a word, so a text's ids are the
ids of its words in a row. Words recur far more often than they appear first, and a small
table of encoded words answers most of a text. Words outside plain Latin script go through
the complete tokenizer with its own normalisation; any other kind of tokenizer file gets
whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The words that a "word ends" tokenizer keeps: contractions, letters, one digit, symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Encoded words kept by a task, about 150 bytes each.
TABLE_WORDS = 800_000
#: Texts are looked up together until they hold so many words.
BLOCK_WORDS = 200_000
_LATIN = "À-ÖØ-öø-įı-ňŊ-ſ"
_PLAIN = re.compile(rf"[\t\n\r -~{_LATIN}]*").fullmatch
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[^\sa-z0-9{_LATIN}]+").findall
_RUNS = re.compile(r"[^ \t\n\r]+").findall


#: Byte-level vocabularies write a byte as the Latin-1 character of its number; bytes whose
#: character is not visible stand as the characters from 256 on, in their order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_STANDS = [(chr(b), chr(256 + i)) for i, b in enumerate(_HIDDEN) if b >= 128]


def _byte_letters(text: str) -> str:
    if text.isascii():
        return text
    text = text.encode().decode("latin-1")
    for byte, stand in _STANDS:
        text = text.replace(byte, stand)
    return text


class TextEncoder:
    """``encode(texts)`` yields each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._whole = Tokenizer.from_str(json.dumps(spec))
        model, splits = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self._by_word = model.get("end_of_word_suffix") and splits[0].get("pattern") == {"Regex": WORD_PATTERN}
        self._special = [t["content"] for t in spec.get("added_tokens") or []]
        self._table: dict[str, bytes] = {}
        if self._by_word:
            ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
            ends[[i for w, i in model["vocab"].items() if w.endswith(model["end_of_word_suffix"])]] = True
            self._ends = ends
            self._merges = Tokenizer.from_str(json.dumps(
                spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}))

    def _words(self, text: str) -> list[str]:
        special = any(s in text for s in self._special)
        if not special and _PLAIN(text):
            return _WORDS(text.lower())
        words: list[str] = []
        for run in _RUNS(text):
            if _PLAIN(run) and not (special and any(s in run for s in self._special)):
                words += _WORDS(run.lower())
            else:
                words.append("\0" + run)  # for the complete tokenizer
        return words

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self._table]
        if len(self._table) + len(new) > TABLE_WORDS:
            self._table.clear()
            new = list(words)
        plain = [w for w in new if w[0] != "\0"]
        if plain:
            text = _byte_letters(" ".join(plain))
            ids = np.array(self._merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = np.flatnonzero(self._ends[ids]) + 1
            if len(stops) != len(plain):
                raise ValueError("the tokenizer's words do not end where its vocabulary says")
            raw, start = ids.tobytes(), 0
            for w, stop in zip(plain, (4 * stops).tolist()):
                self._table[w] = raw[start:stop]
                start = stop
        rest = [w for w in new if w[0] == "\0"]
        if rest:
            for w, e in zip(rest, self._whole.encode_batch_fast([w[1:] for w in rest], add_special_tokens=False)):
                self._table[w] = np.array(e.ids, dtype="<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        if not self._by_word:
            for text in texts:
                yield np.array(self._whole.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()
            return
        block, size = [], 0
        for text in texts:
            block.append(self._words(text) if text else [])
            size += len(block[-1])
            if size >= BLOCK_WORDS:
                yield from self._lookup(block)
                block, size = [], 0
        yield from self._lookup(block)

    def _lookup(self, block: list[list[str]]) -> Iterator[bytes]:
        self._learn(set().union(*block))
        for words in block:
            yield b"".join(map(self._table.__getitem__, words))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return TextEncoder(path)
