"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become symbols: an insult with a weight, a threat, a target, a negation, a
word that reports speech, or none of these. Small transducers read the symbols
side by side; together they are one machine whose state says whether the clause
has named a target, negates, or reports what someone said. It multiplies the
weight of each insult or threat by what surrounds it. The sums over clauses, and
not single words, give the score.

Insults and their weights are learned from labelled texts: words and beginnings of
words that stand in toxic texts, in more different places than chance allows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.tokenizers_io import Memory
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

#: Words of each kind, in the languages of the corpus. Insults are a start for corpora without labels.
WORDS = {
    "insult": "idiot moron stupid scum loser pathetic worthless disgusting trash clown",
    "threat": "kill hurt destroy beat shoot stab töten schlagen tuer frapper matar golpear",
    "target": "you your yourself du dich dein ihr tu toi ton vous tú usted tus",
    "negation": "not no never without nicht kein keine nie ne pas jamais sin nunca",
    "report": "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
FEATURES = ["strongest", "total", "density", "clauses"]
#: Beginnings of words that may be insults.
_LENGTHS = range(4, 8)
_ENDS = ".!?;:\n"
_PUNCTUATION = ".,!?;:\"'()[]{}*#$%&|<>-_"


def _switch(on: str, factor: float, lasts: int) -> dict[tuple[int, str], tuple[int, float]]:
    """A transducer that, after a symbol, multiplies the weights of the next `lasts` words by a factor."""
    table = {}
    for state, symbol in itertools.product(range(lasts + 1), [*WORDS, "other"]):
        table[state, symbol] = (lasts if symbol == on else max(0, state - 1), factor if state else 1.0)
    return table


def grammar() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The transducers for targets, negation and reported speech composed into one."""
    machines = [_switch("target", 1.5, 8), _switch("negation", 0.3, 3), _switch("report", 0.5, 12)]
    composed, open_states = {}, [(0,) * len(machines)]
    while open_states:
        state = open_states.pop()
        for symbol in [*WORDS, "other"]:
            if (state, symbol) in composed:
                continue
            moves = [m[s, symbol] for m, s in zip(machines, state)]
            after = tuple(s for s, _ in moves)
            composed[state, symbol] = (after, math.prod(f for _, f in moves))
            open_states.append(after)
    return composed


class Grammar:
    """Scores texts; `insults` has weights of words (with a space at the end) and of beginnings of words."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.table = insults, grammar()
        self.kinds = {w: kind for kind, ws in WORDS.items() if kind != "insult" for w in ws.split()}
        self.symbols = Memory(self._symbol)

    def _symbol(self, chunk: str) -> tuple[str, float, bool] | None:
        """Kind, weight and whether the clause ends here; None for most words."""
        word, ends = chunk.strip(_PUNCTUATION), chunk[-1:] in _ENDS
        if kind := self.kinds.get(word):
            return kind, 1.0 if kind == "threat" else 0.0, ends
        for key in (f"{word} ", *(word[:n] for n in reversed(_LENGTHS))):
            if key in self.insults:
                return "insult", self.insults[key], ends
        return ("other", 0.0, True) if ends else None

    def features(self, text: str) -> tuple[float, ...]:
        words = text.lower().replace("\n", " \n ").split(" ")
        marked = list(map(self.symbols.__getitem__, words))
        clauses, current, state, last = [], 0.0, (0, 0, 0), -1
        if any(m and m[1] for m in set(marked)):
            for at, mark in enumerate(marked):
                if mark is None:
                    continue
                for _ in range(min(at - last - 1, 12)):
                    state = self.table[state, "other"][0]
                kind, weight, ends = mark
                state, factor = self.table[state, kind]
                current, last = current + weight * factor, at
                if ends:
                    clauses.append(current)
                    current, state = 0.0, (0, 0, 0)
            clauses.append(current)
        clauses = [c for c in clauses if c]
        total = sum(clauses)
        return max(clauses, default=0.0), math.log1p(total), 100 * total / (len(words) + 20), math.log1p(len(clauses))


def _chance(least: int, n: int, rate: float) -> float:
    """Chance of `least` or more hits in `n` trials, for `least` above the mean."""
    term = math.exp(math.lgamma(n + 1) - math.lgamma(least + 1) - math.lgamma(n - least + 1) + least * math.log(rate) + (n - least) * math.log1p(-rate))
    total = 0.0
    for k in range(least, n + 1):
        total += term
        term *= (n - k) / (k + 1) * rate / (1 - rate)
        if term <= 1e-12 * total:
            break
    return total


def learn_insults(texts: DataFrame, most: int = 10_000) -> dict[str, float]:
    """Weights of words and beginnings of words from the rows (text, toxic).

    Counted are the different words that stand before each, so that copies of a
    text count once. A word is kept if chance would give as many toxic places less
    than once in twenty corpora, also if clean texts use it now and then. Its weight
    is the square of its log-odds, so that words which are only a little more
    frequent in toxic texts hardly count. `most` bounds what is looked at, the
    most telling first.
    """
    words = F.split(F.lower("text"), r"[\s\p{Punct}]+")
    pairs = texts.select("toxic", words.alias("w")).select("toxic", F.posexplode("w").alias("at", "word"), F.get("w", F.col("at") - 1).alias("before"))
    places = pairs.where("word != ''").groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
    keys = F.array(F.concat("word", F.lit(" ")), *(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in _LENGTHS))
    counts = places.select(F.explode(keys).alias("key"), "toxic", (1 - F.col("clean")).alias("clean")).where("key is not null")
    counts = counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not total[0] or not total[1]:
        return {}
    rate = total[0] / (total[0] + total[1])
    # The chance is at least exp(-evidence) / (n + 1), so this leaves out no word that passes.
    n = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (n * rate)) + F.col("clean") * F.log(F.greatest("clean", F.lit(1)) / (n * (1 - rate)))
    likely = counts.where(F.col("toxic") > n * rate).withColumn("evidence", evidence).where(F.col("evidence") + F.log(n + 1) > math.log(total[2] / 0.05))
    found = {}
    for key, toxic, clean, _ in likely.orderBy(F.desc("evidence"), "key").limit(most).collect():
        if _chance(toxic, toxic + clean, rate) * total[2] < 0.05:
            found[key] = (toxic, math.log((toxic + 0.5) / total[0]) - math.log((clean + 0.5) / total[1]))
    # A beginning goes if a longer one has nine tenths of its toxic places: the longer one says the same of fewer words.
    covered = {key[:n] for key in found for n in range(1, len(key)) if key[:n] in found and found[key][0] >= 0.9 * found[key[:n]][0]}
    return {key: (odds / 4) ** 2 for key, (_, odds) in found.items() if key not in covered}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return w


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 10_000) -> DataFrame:
    """Scores every whole text from 0 to 1, higher where it is likelier to be toxic.

    `labels` has `id_col` and `toxic` (1 or 0). The model is fitted on at most
    `most_rows` of its rows, those with the least hashes. Returns for every row
    `id`, FEATURES and `score`. A null text is empty and scores as one without a
    match. Without labels of both kinds the words in WORDS count, at fixed weights.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = labels.where("toxic is not null").select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(marked.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(most_rows))
    insults = {f"{w} ": 1.0 for w in WORDS["insult"].split()} | learn_insults(source.join(sample, "id").select("text", "toxic"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Grammar(insults)
        for rows in batches:
            found = pd.DataFrame([scorer.features(t or "") for t in rows["text"]], columns=FEATURES, dtype=float)
            yield pd.concat([rows[["id"]].reset_index(drop=True), found], axis=1)

    scored = stored(source.mapInPandas(run, "id long, " + ", ".join(f"{f} double" for f in FEATURES)), f"{new_workspace(spark, 'toxicity')}/features")
    known = np.array([tuple(map(float, r)) for r in scored.join(sample, "id").select(*FEATURES, "toxic").limit(2 * most_rows).collect()]).reshape(-1, len(FEATURES) + 1)
    mixed = len(known) and 0 < known[:, -1].mean() < 1
    weights = fit_logistic(known[:, :-1], known[:, -1]) if mixed else np.array([1.0, 1.0, 0.0, 0.0, -2.0])
    margin = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(float(weights[-1])))
    return scored.withColumn("score", 1 / (1 + F.exp(-margin)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. A third of all ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    found = score_toxicity(spark, read_table(spark, sf_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
