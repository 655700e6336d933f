"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

1. Each text becomes its set of distinct five-word shingles. Texts with the same
   set share one representative from here on, so large groups of copies cost one row.
2. Bands of a SuperMinHash signature of each representative give candidate links.
   Every band bucket adds one link per member, to its least member, so a bucket of
   any size gives as many rows as it has members.
3. Connected groups of candidates are cut into blocks of bounded size. Each pair of
   blocks of a group is one task's work: it intersects the full shingle sets of the
   documents and returns a spanning forest of the pairs that are similar enough.
4. The connected components of these links are the near-duplicate groups.

No pair is left out within a group of candidates, and pairs themselves are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import parts
from skyledger.llm.components import connected_components
from skyledger.llm.storage import stored
from skyledger.llm.words import GOLDEN, encode, hash_words, mix, window_hashes
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 5
#: Slots of a signature (a prime) and slots in each band: a pair at similarity
#: 0.85 shares no band once in 20,000 times, and one at 0.4 shares one in 12.
#: Lower limits need narrower bands: with 5 slots, 0.8 is missed as rarely.
SLOTS, BAND_ROWS = 127, 6
#: Most documents and shingles that a block of a candidate group holds on average.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 400_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[str | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles, A-Z read as a-z.

    A text with fewer than `width` words gives one shingle of all of them, one
    without words gives none.
    """
    out = []
    for words in hash_words([encode(t).lower() for t in texts]):
        n = min(width, len(words))
        out.append(np.unique(window_hashes(words, n)) if n else words)
    return out


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row for each non-empty set of 64-bit elements.

    Each element visits all slots in an order of its own and offers (visit
    number, random fraction) to each; a slot keeps its least offer. The order is
    `start + visit * step` modulo `slots`, a prime, so that it is a permutation
    that needs no memory. All elements make a visit together. As soon as every
    slot of a set holds an offer, later visits cannot lower one and stop.
    """
    best = np.full(len(sets) * slots, _NONE, np.uint64)
    if not sets:
        return best.reshape(0, slots)
    x = np.concatenate(sets)
    base = np.repeat(np.arange(len(sets)) * slots, [len(s) for s in sets])
    place = mix(x + GOLDEN)
    slot = (place % np.uint64(slots)).astype(np.int64)
    step = 1 + ((place >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64)
    for visit in range(slots):
        x = mix(x + GOLDEN)
        np.minimum.at(best, base + slot, np.uint64(visit << 32) | (x >> np.uint64(32)))
        unfilled = (best.reshape(-1, slots) == _NONE).any(axis=1)
        if not unfilled.any():
            break
        on = unfilled[base // slots]
        x, base, step = x[on], base[on], step[on]
        slot = (slot[on] + step) % slots
    return best.reshape(-1, slots)


def band_keys(sigs: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """For each signature one 64-bit key for each band of `rows` slots; spare slots are left out."""
    bands = sigs[:, : sigs.shape[1] // rows * rows].reshape(len(sigs), -1, rows)
    out = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        out = mix(out + GOLDEN) + bands[:, :, k]
    return mix(out)


def _sketch(batches: Iterator[pd.DataFrame], band_rows: int) -> Iterator[pd.DataFrame]:
    for rows in parts(batches):
        sets = shingle_sets(rows["text"].tolist())
        keys = iter(band_keys(signatures([s for s in sets if len(s)]), band_rows).view(np.int64))
        sums = np.array([(s.sum(), mix(s + GOLDEN).sum()) for s in sets], np.uint64).view(np.int64)
        yield pd.DataFrame({
            "node": rows["node"].to_numpy(),
            "n_shingles": [len(s) for s in sets],
            "set_a": sums[:, 0],
            "set_b": sums[:, 1],
            "bands": [next(keys) if len(s) else None for s in sets],
        })


def similar_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with 100 * intersection >= percent * union.

    Documents are taken from the largest to the smallest set. Each is compared
    at once with all later ones that are not yet in its tree.
    """
    order = sorted(range(len(sets)), key=lambda k: -len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    values, element = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    tree = np.arange(len(sets))
    held = np.zeros(len(values), bool)
    edges = []
    for k in range(len(sets) - 1):
        last = np.searchsorted(-sizes, -(percent * sizes[k] / 100) + 1e-6, side="right")
        if last <= k + 1:
            continue
        own = element[firsts[k] : firsts[k + 1]]
        held[own] = True
        shared = np.add.reduceat(held[element[firsts[k + 1] : firsts[last]]], firsts[k + 1 : last] - firsts[k + 1], dtype=np.int64)
        held[own] = False
        union = sizes[k] + sizes[k + 1 : last] - shared
        for j in k + 1 + np.flatnonzero(100 * shared >= percent * union):
            if tree[j] != tree[k]:
                tree[tree == tree[j]] = tree[k]
                edges.append((order[k], order[j]))
    return edges


def _tiles(members: DataFrame) -> DataFrame:
    """(node, tile): the tasks that compare each node of (node, component, n_shingles)."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    placed = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return placed.select("node", "component", "own", others.alias("other")).select(
        "node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, band_rows: int = BAND_ROWS) -> DataFrame:
    """Near-duplicate groups: documents linked where 100 * intersection >= percent * union.

    `band_rows` is the number of signature slots in a band; a lower `percent` needs fewer.
    Returns for every row `node` (its id), `n_shingles` (size of its set) and
    `component_id`, the least id that can be reached over links, its own included.
    Texts without words, nulls among them, are linked with nothing. Rows that
    repeat an id count as linked with each other. A row without an id gets the
    component of its exact copies, or null.
    """
    work = new_workspace(spark, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(
        source.mapInPandas(lambda batches: _sketch(batches, band_rows), "node long, n_shingles long, set_a long, set_b long, bands array<long>"),
        f"{work}/sketches",
    )
    same = ["n_shingles", "set_a", "set_b"]
    groups = stored(
        sketches.where("n_shingles > 0 and node is not null").groupBy(*same).agg(F.min("node").alias("first"), F.min("bands").alias("bands")),
        f"{work}/groups",
    )
    buckets = groups.select("first", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("most > least")
    candidates = buckets.join(shared, "band").where("first > least").select(F.col("first").alias("a"), F.col("least").alias("b"))
    sizes = groups.groupBy(F.col("first").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    members = connected_components(spark, candidates, f"{work}/candidates").join(sizes, "node")

    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        sets, nodes = shingle_sets(tile["text"].tolist()), tile["node"].to_numpy()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in similar_forest(sets, percent)], columns=["a", "b"], dtype="int64")

    links = source.join(_tiles(members), "node").groupBy("tile").applyInPandas(verify, "a long, b long")
    found = connected_components(spark, links, f"{work}/links").withColumnRenamed("node", "first")
    whole = groups.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    own = F.coalesce(F.least("component_id", "node"), "component_id", "node")
    return sketches.select("node", *same).join(whole, same, "left").select("node", "n_shingles", own.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, similarity of at least 0.85."""
    found = near_duplicates(spark, read_table(spark, sf_dir, "documents"))
    return found.select(F.col("node").alias("doc_id"), "n_shingles", "component_id", F.expr("node <=> component_id").alias("kept"))
