"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size, and each group is
packed by itself: a document's full sequences are cut off, the rests are placed
by first-fit decreasing, and what is left over fills the gaps.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tokenizers_io import byte_level, read_file
from skyledger.sources.tables import read_table

#: Documents in a group, on average.
GROUP_DOCS = 1024
#: Gaps of fewer tokens are padded rather than filled with a piece cut to fit.
LEAST_GAP = 32
_PIECES = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """For each size the first bin with room for it.

    A tournament tree holds the free room of all bins: each node has the greater
    of the two below it, so the first bin with room is found from the top down.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    out = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        out.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return out


def pack(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold each token of each document once.

    Every sequence but the last few is full or lacks fewer than LEAST_GAP tokens.
    What remains at the end is cut into sequences whose lengths are powers of two,
    which need no padding.
    """
    full = [[(doc, start, capacity)] for doc, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, doc) for doc, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    bins: list[list[tuple[int, int, int]]] = []
    for (size, doc), place in zip(rests, first_fit([size for size, _ in rests], capacity)):
        if place == len(bins):
            bins.append([])
        bins[place].append((doc, lengths[doc] - size, size))
    used = [sum(piece[2] for piece in b) for b in bins]
    at = 0
    while at < len(bins) - 1:
        gap = capacity - used[at]
        if gap < LEAST_GAP:
            at += 1
            continue
        doc, start, size = bins[-1].pop()
        taken = min(size, gap)
        bins[at].append((doc, start, taken))
        used[at] += taken
        if taken < size:
            bins[-1].append((doc, start + taken, size - taken))
        used[-1] -= taken
        if not bins[-1]:
            bins.pop()
            used.pop()
    if bins and capacity - used[-1] >= LEAST_GAP:
        left, rest = bins.pop(), used[-1]
        while rest:
            room = 1 << (rest.bit_length() - 1)
            rest -= room
            bins.append([])
            while room:
                doc, start, size = left.pop()
                taken = min(size, room)
                bins[-1].append((doc, start, taken))
                room -= taken
                if taken < size:
                    left.append((doc, start + taken, size - taken))
    return full + bins


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents, placed in sequences of at most `capacity` tokens.

    `tokenizer` is the path of a byte-level BPE tokenizer file. Each document gets
    `end_id` after its own ids; an empty or null text is that id alone. Returns
    for each piece `id`, `start` and `length` within its document, `doc_tokens`,
    `sequence_id`, `offset` there, and `ids`, little-endian unsigned 32-bit
    integers. Rows may repeat or lack an id: each is a document.
    """
    model = read_file(tokenizer)
    groups = max(1, -(-docs.count() // GROUP_DOCS))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "text"], ignore_index=True)
        encode = byte_level(model).encode_ordinary
        ids = [np.array([*encode(text or ""), end_id], "<u4") for text in rows["text"]]
        names = rows["id"].tolist()
        out = []
        for number, sequence in enumerate(pack([len(x) for x in ids], capacity)):
            offset = 0
            for doc, start, size in sequence:
                out.append((names[doc], start, size, len(ids[doc]), key[0] << 32 | number, offset, ids[doc][start : start + size].tobytes()))
                offset += size
        return pd.DataFrame(out, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"id": "Int64"})

    dealt = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.floor(F.rand(7) * groups).alias("group"),
    )
    return dealt.groupBy("group").applyInPandas(packed, _PIECES)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
