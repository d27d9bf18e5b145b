"""Tokenize texts word by word with a cache, giving exactly the ids of the whole text.

Tokenizers split a text before a space that starts a new word, so the ids of a
text are the ids of its words in a row. Words repeat far more often than texts do, so each
worker process looks most of them up. Texts where the split would not hold (runs of blanks,
a leading blank) are encoded whole by the tokenizer itself.
"""

from __future__ import annotations

import re

#: Words kept per worker process, about 100 MB; beyond it the cache starts anew.
CACHED_WORDS = 400_000


class WordCache:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``encode_words`` gets distinct words and returns the bytes of each as it stands after a
    space; ``encode_whole`` encodes one text or first word as it stands. ``uneven`` finds texts
    that must be encoded whole.
    """

    def __init__(self, encode_words, encode_whole, uneven: re.Pattern, limit: int = CACHED_WORDS):
        self._encode_words = encode_words
        self._encode_whole = encode_whole
        self._uneven = uneven
        self._limit = limit
        self._words: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if self._uneven.search(t) else t.split(" ") for t in texts]
        if len(self._words) > self._limit:
            self._words.clear()
        if len(self._first) > self._limit:
            self._first.clear()
        words: set[str] = set()
        for parts in split:
            if parts:
                words.update(parts[1:])
        missing = list(words.difference(self._words))
        self._words.update(zip(missing, self._encode_words(missing)))
        first = list({parts[0] for parts in split if parts}.difference(self._first))
        self._first.update(zip(first, self._encode_whole(first)))
        uneven = iter(self._encode_whole([t for t, parts in zip(texts, split) if parts is None]))
        known = self._words.__getitem__
        return [
            next(uneven) if parts is None else self._first[parts[0]] + b"".join(map(known, parts[1:]))
            for parts in split
        ]
