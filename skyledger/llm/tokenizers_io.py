"""Tokenizer files as values that tasks can carry, and memories of encoded words.

Files are read by the caller's process, so that tasks need no path. They are a
few megabytes, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import functools
import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken
import tokenizers

#: Pieces of a text that byte-level BPE encodes one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.cache
def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def symbol_bytes(token: str) -> bytes:
    symbols = byte_symbols()
    return bytes(symbols[c] for c in token)


@functools.lru_cache(maxsize=2)
def ranked(text: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


@functools.lru_cache(maxsize=2)
def byte_level(text: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer file, special tokens read as plain text.

    Its merges must be listed in the order of the ids they make.
    """
    model = json.loads(text)["model"]
    special = {t["content"] for t in json.loads(text)["added_tokens"]}
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if ids != sorted(ids):
        raise ValueError("the merges are not in the order of their ids")
    ranks = {symbol_bytes(t): k for t, k in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


class Memory(dict):
    """Encoded words by word; starts anew when it holds `most` of them."""

    def __init__(self, encode: Callable[[str], bytes | None], most: int = 400_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self.most:
            self.clear()
        out = self[word] = self.encode(word)
        return out


#: Characters for which lower case, normal form and word breaks are the same in Python as in the tokenizer.
_OTHERS = re.compile("[^\t\n\r -~¡-±´-¸º»¿-ž]")
_WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


@functools.lru_cache(maxsize=2)
def word_end(text: str) -> Callable[[str], bytes]:
    """An encoder with the ids of a lower-case BPE tokenizer file with word ends, as little-endian 16-bit integers.

    Latin text is split at spaces and each word encoded once. All other text goes
    through the tokenizer itself.
    """
    whole = tokenizers.Tokenizer.from_str(text)
    whole.encode_special_tokens = True
    model = json.loads(text)["model"]
    end = model["end_of_word_suffix"]
    special = {t["content"] for t in json.loads(text)["added_tokens"]}
    # A byte that no UTF-8 text has marks the end of a word.
    ranks = {
        symbol_bytes(t.removesuffix(end)) + b"\xff" * t.endswith(end): k for t, k in model["vocab"].items() if t not in special
    }
    ranks[b"\xff"] = len(model["vocab"])
    pieces = tiktoken.Encoding("word-end", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def word(chunk: str) -> bytes:
        found = _WORD_PIECES.findall(chunk.lower())
        return np.array([k for p in found for k in pieces(p.encode() + b"\xff")], "<u2").tobytes()

    memory = Memory(word)

    def encode(text: str) -> bytes:
        if _OTHERS.search(text):
            return np.array(whole.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        return b"".join(map(memory.__getitem__, text.split(" ")))

    return encode
