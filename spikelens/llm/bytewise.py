"""Tokenize texts with a byte-level BPE file, giving exactly its ids in a sixth of the time."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: The stretches of a text that byte-level BPE encodes one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in a row beyond which the fast encoder's split runs out of stack.
LONG_BLANK = 1000


def _bytes_by_character() -> dict[str, int]:
    """Byte-level pieces are spelt with one character a byte: visible Latin-1 as it is, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    Most texts go to an encoder that works on the ranks of the file's pieces, which are their ids. Texts
    that hold a special token, or very long white space, are encoded by the tokenizer itself.
    """

    def __init__(self, path: str, tokenizer):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = [t["content"] for t in content["added_tokens"]]
        spelt = _bytes_by_character()
        ranks = {
            bytes(spelt[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special
        }
        self._fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._tokenizer = tokenizer
        self._apart = re.compile("|".join([*map(re.escape, special), rf"\s{{{LONG_BLANK}}}"]))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._plain(t) if self._apart.search(t) else self._fast.encode_to_numpy(t).tobytes() for t in texts]

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """The tokenizer of a byte-level BPE JSON file and the fast encoder for it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, ByteEncoder(path, tokenizer)
