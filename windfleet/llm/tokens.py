"""Token ids of whole texts from a word-level BPE tokenizer file, each distinct word encoded once.

Some tokenizers drop white space and encode what lies between as if it stood alone. For
these, a text's ids are its words' ids in a row. Each Python worker remembers the words it
has encoded, so a corpus costs little more than its vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from windfleet.llm.words import chunks, words

REMEMBERED = 1_500_000
# 1: ASCII letters; 2: other ASCII characters but the apostrophe, which may join what follows.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[65:91] = _KIND[97:123] = 1
_KIND[39] = _KIND[128:] = 0
_OPEN: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``content`` is the tokenizer's JSON. It must lower its input, and its split pattern must
    never match white space.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(content)
        split = regex.search(r'"Regex":\s*"((?:[^"\\]|\\.)*p\{L\}(?:[^"\\]|\\.)*)"', content)
        if not split or self.whole.encode(" a  a ", add_special_tokens=False).ids != 2 * self.whole.encode("A", add_special_tokens=False).ids:
            raise ValueError("this tokenizer doesn't encode words one by one")
        self.pieces = regex.compile(split[1].replace("\\\\", "\\"))
        # The model alone, for pieces that are already lowered and split.
        self.model = Tokenizer(self.whole.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.closes = np.zeros(self.whole.get_vocab_size() + 1, dtype=bool)
        self.closes[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = [token.content.encode() for token in self.whole.get_added_tokens_decoder().values()]
        self.odd = regex.compile("|".join([r"[^\S\n]", *(regex.escape(s.decode()) for s in self.special)]))
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.start, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each word has."""
        joined = "\n".join(texts)
        lowered = (joined.lower().split("\n")) if joined.isascii() else self.whole.normalizer.normalize_str(joined).split(" ")
        if len(lowered) == len(texts) and not self.odd.search(joined):
            split = [[word] if word.isalpha() else self.pieces.findall(word) for word in lowered]
            joined = [" ".join([piece for word in split[at : at + 1000] for piece in word]) for at in range(0, len(split), 1000)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.r_[0, np.flatnonzero(self.closes[ids]) + 1]
            last = np.cumsum([len(word) for word in split])
            if len(ends) == last[-1] + 1:
                return ids, np.diff(np.r_[0, ends[last]])
        if len(texts) > 1:  # a word with other white space or a special token's name is among them
            half = len(texts) // 2
            parts = [self.encode_words(part) for part in (texts[:half], texts[half:])]
            return tuple(np.concatenate(both) for both in zip(*parts, strict=True))
        ids = np.array(self.whole.encode(texts[0], add_special_tokens=False).ids, np.uint32)
        return ids, np.array([len(ids)])

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        ids, size = self.encode_words(texts)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.known, hashes)
        self.start, self.size = np.insert(self.start, at, start), np.insert(self.size, at, size)
        self.known = np.insert(self.known, at, hashes)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of whole texts: (rows, their ids in a row, each text's offsets in them); null counts as empty."""
        for rows, raw, bounds in chunks(texts):
            data = raw.tobytes()
            kind, breaks = _KIND[raw], np.zeros(len(raw), dtype=bool)
            if not any(name in data for name in self.special):
                breaks[1:] = kind[1:] + kind[:-1] == 3  # a letter beside a character that can't share a piece with it
            w = words(raw, bounds, lower=False, breaks=breaks)
            distinct, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
            new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
            if len(self.known) > REMEMBERED and new.any():
                self.forget()
                new[:] = True
            if new.any():
                spans = zip(w.begin[first[new]].tolist(), w.end[first[new]].tolist(), strict=True)
                self._learn(distinct[new], [data[a:b].decode("utf-8") for a, b in spans])
            at = np.searchsorted(self.known, distinct)[which]
            size, start = self.size[at], self.start[at]
            before = np.r_[0, np.cumsum(size)]
            ids = self.ids[np.repeat(start - before[:-1], size) + np.arange(before[-1])]
            yield rows, ids, before[w.first]


def encoder(content: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file's content."""
    if content not in _OPEN:
        _OPEN.clear()
        _OPEN[content] = WordEncoder(content)
    return _OPEN[content]
