"""Byte-level BPE as a finite-state transducer that is built while it reads.

In a vocabulary made by merges, a row of tokens is the encoding of its bytes
exactly if every two neighbours are the encoding of theirs. So the encoding of
every prefix of a word ends with one known token, and grows byte by byte. A token
is settled once every token that could still grow starts after it. A state is the
last settled token and the bytes after it; states and steps are made when first
needed and then looked up.
"""

from __future__ import annotations

import codecs
import functools
import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import parts
from skyledger.llm.tokenizers_io import PIECES, Memory, ranked, read_file
from skyledger.sources.tables import read_table


class Transducer:
    """Encodes words byte by byte; `most` bounds the steps that are remembered."""

    def __init__(self, ranks: dict[bytes, int], most: int = 1_000_000):
        self.ranks, self.most = ranks, most
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.growing = {t[:k] for t in ranks for k in range(len(t))}
        #: The two tokens that each token is merged from; None for one that merges never make.
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.restart()

    def restart(self) -> None:
        #: A state: the settled token before, the bytes since, and where the last token of each of their prefixes starts.
        self.states: list[tuple[bytes, bytes, tuple[int, ...]]] = [(b"", b"", (0,))]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[bytes, int]] = {}

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        if token not in self.halves:
            rank, cuts = self.ranks[token], ((token[:k], token[k:]) for k in range(1, len(token)))
            self.halves[token] = next((pair for pair in cuts if all(map(self.made, pair)) and self.apart(*pair, rank)), None)
        return self.halves[token]

    def made(self, token: bytes) -> bool:
        """Whether merging the bytes of a token gives the token."""
        return token in self.ranks and (len(token) == 1 or self.split(token) is not None)

    def apart(self, a: bytes, b: bytes, before: float = math.inf) -> bool:
        """Whether merges of lower rank than `before` make two neighbours of their bytes and none joins across them.

        Merges happen in the order of their ranks, from left to right in a tie. So the
        last merge on either side is undone again and again, and the tokens that then
        meet must not have had the time to join.
        """
        ranks = self.ranks
        last_a, last_b = (ranks[t] if len(t) > 1 else -1 for t in (a, b))
        if max(last_a, last_b) >= before:
            return False
        while ranks.get(a + b, before) >= before:
            if last_a > last_b:
                before, a = last_a, self.split(a)[1]
                last_a = ranks[a] if len(a) > 1 else -1
            elif last_b >= 0:
                before, b = last_b + 1, self.split(b)[0]
                last_b = ranks[b] if len(b) > 1 else -1
            else:
                return True
        return False

    def _packed(self, text: bytes, starts: tuple[int, ...], end: int) -> bytes:
        """Ids of the tokens that the first `end` bytes have."""
        out = []
        while end:
            out.append(self.ids[text[starts[end] : end]])
            end = starts[end]
        return b"".join(reversed(out))

    def step(self, state: int, byte: int) -> tuple[bytes, int]:
        """The ids that a byte settles, and the next state."""
        before, text, starts = self.states[state]
        text += bytes([byte])
        end = len(text)
        for start in range(end):
            token = text[start:]
            if token in self.ranks and self.made(token):
                left = text[starts[start] : start] if start else before
                if not left or self.apart(left, token):
                    break
        starts += (start,)
        # What all prefixes that may still grow have in common is settled.
        cut = end
        for live in range(end - 1, -1, -1):
            if text[live:] in self.growing:
                while cut != live:
                    if cut > live:
                        cut = starts[cut]
                    else:
                        live = starts[live]
                if not cut:
                    break
        left, rest = text[starts[cut] : cut] if cut else before, text[cut:]
        # Once no token can start where the open bytes do, what stands before them is of no more use.
        after = (left if rest in self.growing else b"", rest, tuple([s - cut if s > cut else 0 for s in starts[cut:]]))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self._packed(text, starts, cut), self.numbers[after]

    def encode(self, word: bytes) -> bytes:
        """Ids of a word as little-endian unsigned 32-bit integers."""
        if word in self.ranks:
            return self.ids[word]
        if len(self.steps) > self.most:
            self.restart()
        out, state, steps = [], 0, self.steps
        for byte in word:
            known = steps.get(state << 8 | byte)
            if known is None:
                known = steps[state << 8 | byte] = self.step(state, byte)
            ids, state = known
            if ids:
                out.append(ids)
        _, text, starts = self.states[state]
        return b"".join([*out, self._packed(text, starts, len(text))])


class TextEncoder:
    """Encodes whole texts: split into pieces, each piece through the transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(PIECES).findall
        self.known = Memory(lambda piece: self.transducer.encode(piece.encode()))
        self.words = Memory(self._word)

    def _word(self, word: str) -> bytes | None:
        """A word with the space before it, or None if the space's piece depends on what stands around it."""
        return None if not word or word[-1].isspace() else self.pieces(" " + word)

    def pieces(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        found = [self.words[word] for word in rest]
        if None in found or first[-1:].isspace():
            return self.pieces(text)
        return self.pieces(first) + b"".join(found)


@functools.lru_cache(maxsize=1)
def text_encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(ranked(rank_file))


@functools.lru_cache(maxsize=1)
def token_bytes(rank_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in ranked(rank_file).items()}


def decode_stream(chunks: Iterable[bytes], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of ids that arrive in chunks. A character cut between two tokens or chunks waits for its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
    yield machine.decode(b"", final=True)


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", chunk_ids: int = 65_536) -> DataFrame:
    """Ids of every whole text, and the text that they decode to.

    `rank_path` names a rank file: a base64 token and its rank on each line.
    Returns for every row `id`, `ids` (little-endian unsigned 32-bit integers)
    and `decoded`. A null text is an empty one and has no ids.
    """
    rank_file = read_file(rank_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, tokens = text_encoder(rank_file), token_bytes(rank_file)
        for rows in parts(batches):
            ids = [encoder.encode(text or "") for text in rows["text"]]
            size = 4 * chunk_ids
            decoded = ["".join(decode_stream((x[k : k + size] for k in range(0, len(x), size)), tokens)) for x in ids]
            yield pd.DataFrame({"id": rows["id"], "ids": ids, "decoded": decoded})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInPandas(run, "id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = encode_documents(read_table(spark, sf_dir, "documents"), path)
    return found.select(
        F.col("id").alias("doc_id"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
