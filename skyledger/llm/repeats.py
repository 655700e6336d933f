"""Removal of passages that occur more than once in a corpus.

Every word position starts a suffix. Suffixes are dealt out by a prefix of
variable length: from the start of the suffix to the end of the least eight-word
run within its first `window` words. Equal windows have equal prefixes, and
neighbouring suffixes mostly end their prefixes at the same run, so a text of n
words has about n / 14 distinct prefixes. A prefix that occurs once in the corpus
has a subtree of one leaf, and its suffixes are dropped before any is sent on.

Of each other subtree only the nodes at depth `window` matter: a node there with
two leaves or more is a passage that repeats. A node is named by the hash of the
path to it, 64 bits, so a leaf costs eight bytes and not its words. Tasks join
equal nodes before they send them, so a passage that a third of all documents
share reaches its subtree once per task part and not once per document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.batches import parts
from skyledger.llm.storage import stored
from skyledger.llm.words import encode, hash_words, window_hashes
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

#: Words of the runs that end prefixes.
RUN = 8
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_FOUND = "row long, prefix long, starts binary, nodes binary"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of each `width` consecutive ones."""
    have = 1
    while have < width:
        add = min(have, width - have)
        x = np.minimum(x[:-add], x[add:])
        have += add
    return x


def prefixes(words: np.ndarray, window: int) -> np.ndarray:
    """For each start of a window, the hash of the run that ends its prefix."""
    run = min(RUN, window)
    return _sliding_min(window_hashes(words, run), window - run + 1) if len(words) >= window else np.empty(0, np.uint64)


def prefix_ends(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of each run that ends a prefix: one value for each place in the text."""
    own = prefixes(words, window)
    if not len(own):
        return own
    run = min(RUN, window)
    edge = np.full(window - run, np.iinfo(np.uint64).max, np.uint64)
    # A run ends a prefix if it is the least run of any window around it: of those windows' least runs, it is the greatest.
    greatest = ~_sliding_min(np.concatenate([edge, ~own, edge]), window - run + 1)
    runs = window_hashes(words, run)
    return runs[runs == greatest]


def _count_prefixes(window: int) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches):
            ends = [prefix_ends(words, window) for words in hash_words([encode(t) for t in rows["text"]])]
            found = [np.unique(e, return_counts=True) for e in ends]
            yield pd.DataFrame({
                "row": np.repeat(rows["row"].to_numpy(np.int64), [len(f) for f, _ in found]),
                "prefix": np.concatenate([f for f, _ in found]).view(np.int64),
                "times": np.concatenate([n for _, n in found]),
            })

    return count


def _joined(row: np.ndarray, start: np.ndarray, node: np.ndarray, prefix: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which leaves lie below a node with several leaves, and the first leaf of each node."""
    _, first, index, n = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
    repeated = (n > 1) | (np.bincount(index, known) > 0)
    return repeated[index], first


def _packed(row: np.ndarray, start: np.ndarray, node: np.ndarray | None = None, prefix: np.ndarray | None = None) -> pd.DataFrame:
    """Rows of _FOUND: leaves with the same row and prefix side by side become one."""
    if not len(row):
        return pd.DataFrame({"row": [], "prefix": [], "starts": [], "nodes": []})
    change = row[1:] != row[:-1]
    if prefix is not None:
        change |= prefix[1:] != prefix[:-1]
    cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(row)]
    spans = list(zip(cuts, cuts[1:]))
    start = start.astype("<i4")
    return pd.DataFrame({
        "row": row[cuts[:-1]],
        "prefix": None if prefix is None else prefix[cuts[:-1]].view(np.int64),
        "starts": [start[a:b].tobytes() for a, b in spans],
        "nodes": None if node is None else [node[a:b].tobytes() for a, b in spans],
    })


def _leaves(window: int) -> Callable:
    """Joins equal nodes within a part; yields leaves known to repeat (no prefix) and one leaf of every node."""

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches):
            got = []
            for row, shared, words in zip(rows["row"], rows["prefixes"], hash_words([encode(t) for t in rows["text"]])):
                own = prefixes(words, window)
                at = np.flatnonzero(np.isin(own, np.asarray(shared, np.int64).view(np.uint64)))
                got.append((np.full(len(at), row, np.int64), at, window_hashes(words, window)[at], own[at]))
            row, start, node, prefix = (np.concatenate(x) for x in zip(*got))
            if len(row):
                repeated, first = _joined(row, start, node, prefix, np.zeros(len(row)))
                yield _packed(row[repeated], start[repeated])
                first.sort()
                yield _packed(row[first], start[first], node[first], prefix[first])

    return leaves


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leaves that repeat, from leaves sorted by prefix. Of an unfinished subtree one leaf of each node is carried on."""
    held = [np.empty(0, t) for t in (np.int64, np.int32, np.uint64, np.int64, np.float64)]
    for batch in batches:
        if not len(batch):
            continue
        n = [len(s) // 4 for s in batch["starts"]]
        new = [
            np.repeat(batch["row"].to_numpy(np.int64), n),
            np.frombuffer(b"".join(batch["starts"]), "<i4"),
            np.frombuffer(b"".join(batch["nodes"]), np.uint64),
            np.repeat(batch["prefix"].to_numpy(np.int64), n),
            np.zeros(sum(n)),
        ]
        row, start, node, prefix, known = (np.concatenate(x) for x in zip(held, new))
        repeated, first = _joined(row, start, node, prefix, known)
        out = repeated & (known == 0)
        order = np.lexsort((start[out], row[out]))
        yield _packed(row[out][order], start[out][order])
        first = first[prefix[first] == prefix[-1]]
        held = [row[first], start[first], node[first], prefix[first], repeated[first].astype(np.float64)]


def covered(starts: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of the starts."""
    steps = np.zeros(n_words + 1, np.int64)
    starts = np.unique(starts)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + window, n_words), -1)
    return np.cumsum(steps[:-1]) > 0


def _remove(window: int) -> Callable:
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts(batches):
            texts, words, removed = [], [], []
            for text, starts in zip(rows["text"], rows["starts"]):
                data = encode(text)
                if starts is None or not len(starts):
                    words.append(len(data.split()))
                    removed.append(0)
                    texts.append(text)
                    continue
                found = _WORD.findall(data)
                gone = covered(np.frombuffer(b"".join(starts), "<i4"), len(found), window)
                kept = b"".join(w for w, g in zip(found, gone.tolist()) if not g)
                words.append(len(found))
                removed.append(int(gone.sum()))
                texts.append(kept.decode("utf-8", "surrogatepass").rstrip(" \t\n\v\f\r"))
            yield rows.drop(columns="starts").assign(text=texts, n_words=words, n_removed=removed)

    return remove


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, others: tuple[str, ...] = ()) -> DataFrame:
    """Texts without the passages of `window` words or more that occur more than once.

    Returns for every row `id`, `text`, `n_words`, `n_removed` and the columns named
    in `others`, which must have other names than these. Each word goes
    that lies in a window whose words also start anywhere else in the corpus, in
    the same text or another; all copies go, the first too. Kept words keep the
    white space after them. Texts with fewer words, empty ones and nulls stay as
    they are. Rows that repeat are passages that repeat.
    """
    work = new_workspace(spark, "repeats")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *others)
    source = source.withColumn("row", F.xxhash64("id", "text"))
    prefix = stored(source.select("row", "text").mapInPandas(_count_prefixes(window), "row long, prefix long, times long"), f"{work}/prefixes")
    shared = prefix.groupBy("prefix").agg(F.sum("times").alias("n")).where("n > 1").select("prefix")
    by_row = prefix.join(shared, "prefix").groupBy("row").agg(F.collect_set("prefix").alias("prefixes"))
    leaves = stored(
        source.select("row", "text").join(by_row, "row").select("row", "text", "prefixes").mapInPandas(_leaves(window), _FOUND),
        f"{work}/leaves",
    )
    trees = leaves.where("prefix is not null").repartition("prefix").sortWithinPartitions("prefix").mapInPandas(_subtrees, _FOUND)
    found = trees.union(leaves.where("prefix is null")).groupBy("row").agg(F.collect_list("starts").alias("starts"))
    kept = source.select("id", "text", *others)
    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return source.join(found, "row", "left").select(*kept.columns, "starts").mapInPandas(_remove(window), schema)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without repeated passages of 35 words: how many words went, and a digest of the rest."""
    kept = remove_repeats(spark, read_table(spark, sf_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
