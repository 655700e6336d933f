"""Exact and near duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import near_dedup
from skyledger.llm.components import connected_components
from skyledger.llm.exact_dedup import exact_duplicates, keep_latest
from skyledger.llm.near_dedup import near_duplicates, shingle_sets, signatures
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.words import CHUNK, hash_words
from skyledger.session import new_workspace


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "new" + str(rng.random())[2:6]
    return " ".join(words)


def documents():
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 40)
    rows = [(k, edited(rng, base, k % 6)) for k in range(30)]
    rows += [(100 + k, f"{prose(rng, 60)} {passage} {prose(rng, 20 * k)}") for k in range(5)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a b"), (204, "A  B"), (205, "x " * 300), (206, base.upper()), (207, prose(rng, 20_000))]
    return [*rows, rows[0], (None, "no id here"), (None, None)]


def test_exact_groups_with_and_without_clashing_digests(make_docs):
    rows = documents()
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").lower(), []).append(i)
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.substring(F.sha2(t, 256), 1, 1)):
        found = exact_duplicates(make_docs(rows).sparkSession, make_docs(rows), digest=digest).collect()
        assert sorted((str(r.id), str(r.keep_id), r.group_size) for r in found) == want
        assert all(r.kept == (r.id == r.keep_id) for r in found)


def test_exact_state_goes_on_with_new_files(spark):
    work = new_workspace(spark, "state")
    schema = "digest string, id long, place long"
    for rows in ([("a", 1, 1), ("b", 2, 2)], [("a", 3, 3)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/in")
        found = keep_latest(spark, f"{work}/in", schema, f"{work}/state")
    assert sorted((r.digest, r.keep_id, r.group_size) for r in found.collect()) == [("a", 3, 2), ("b", 2, 1)]


def test_near_groups(make_docs):
    rows = documents()
    sets = []
    for i, t in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    least = {i: i for i, _ in sets if i is not None}
    for _ in range(5):
        for (i, a), (j, b) in itertools.combinations([s for s in sets if s[0] is not None], 2):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates(make_docs(rows).sparkSession, make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {r.node: r.component_id for r in found if r.node is not None} == least
    assert sorted(r.n_shingles for r in found) == sorted(len(s) for _, s in sets)


def test_corpus_keeps_one_of_texts_at_four_fifths(make_docs):
    words = prose(random.Random(2), 104).split()
    changed = lambda *places: " ".join("new" if k in places else w for k, w in enumerate(words))
    # Of 100 shingles, two changes leave 90 (90 / 110 shared) and five leave 75 (75 / 125).
    docs = make_docs([(1, changed()), (2, changed(20, 60)), (3, changed(10, 30, 50, 70, 90))])
    assert sorted(r.doc_id for r in near_dedup(docs.sparkSession, docs, "").collect()) == [1, 3]


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    text = prose(rng, 800)
    a, b = shingle_sets([text, edited(rng, text, 20)])
    x, y = signatures([a, b])
    true = len(set(a) & set(b)) / len(set(a) | set(b))
    assert abs((x == y).mean() - true) < 0.12


def test_words_of_long_texts_hash_alike():
    long = b"word " * (CHUNK // 4) + b"last"
    whole, short = hash_words([long, b"\tlast word\n"])
    assert len(whole) == CHUNK // 4 + 1 and whole[-1] == short[0] and whole[0] == short[1]


def test_components_of_a_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(900, 901), (950, 950)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(spark, edges, new_workspace(spark, "chain")).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900, 950: 950}


def test_repeated_passages(make_docs):
    rows = documents()
    for window in (35, 5):
        words = [(t or "").split() for _, t in rows]
        seen = {}
        for w in words:
            for k in range(len(w) - window + 1):
                seen[tuple(w[k : k + window])] = seen.get(tuple(w[k : k + window]), 0) + 1
        want = []
        for (i, _), w in zip(rows, words):
            gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
            want.append((str(i), len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
        docs = make_docs(rows).select("doc_id", "text")
        found = remove_repeats(docs.sparkSession, docs, window=window).collect()
        assert sorted((str(r.id), r.n_words, r.n_removed, (r.text or "").split()) for r in found) == sorted(want)


def test_empty_tables(make_docs, spark):
    docs = make_docs([])
    assert exact_duplicates(spark, docs).isEmpty()
    assert near_duplicates(spark, docs).isEmpty()
    assert remove_repeats(spark, docs).isEmpty()
