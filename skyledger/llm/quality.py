"""Quality rules: statistics of a text, and an ordered list of conditions learned from labelled ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.expressions import let, sum_of
from skyledger.llm.storage import stored
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

_SPACES = r"[ \t-\r]+"
_WORD = r"[^ \t-\r]"
_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
#: What the rules may test, each from COUNTS. Shares do not depend on a text's length.
SHARES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "upper_share": "n_upper / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
    "words": "cast(n_words as double)",
}


def _covered(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more."""
    def twins(o: Column) -> Column:
        return F.filter(o, lambda x, k: F.get(o, k - 1)["h"].eqNullSafe(x["h"]) | F.get(o, k + 1)["h"].eqNullSafe(x["h"]))

    def length(starts: Column) -> Column:
        return sum_of(F.transform(starts, lambda p, k: F.least(F.lit(_WINDOW), F.get(starts, k + 1) - p).cast("long")))

    ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    return let(let(ordered, lambda o: F.sort_array(F.transform(twins(o), lambda x: x["at"]))), length)


def add_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with COUNTS of its texts in place of the texts. A null text has no words.

    Words and window hashes are columns of their own, so that they are made once
    and the checks on them run as generated code.
    """
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    others = [c for c in df.columns if c != text_col]
    texts = df.withColumn("_text", F.coalesce(F.col(text_col).cast("string"), F.lit(""))).select(
        *others,
        F.filter(F.split("_text", _SPACES), lambda w: w != "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(_WORD)).alias("_lines"),
        (F.length("_text") - count(r"[ \t-\r]")).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_upper"),
        count(r"[!?]").alias("n_marks"),
    )
    counted = ["word_chars", "n_symbols", "n_upper", "n_marks", "n_words", "n_lines", "n_dup_lines"]
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - _WINDOW), lambda k: F.xxhash64(*(F.get("_words", k + j) for j in range(_WINDOW))))
    hashed = texts.select(
        *others, *counted[:4],
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > _WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("_hashes"),
    )
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    return hashed.select(*others, *counted, F.when(repeats, _covered(F.col("_hashes"))).otherwise(0).alias("n_repeat_words"))


def _shares() -> list[Column]:
    return [F.expr(f"coalesce(try_divide({v.split(' / ')[0]}, {v.split(' / ')[1]}), 0.0)" if " / " in v else v).alias(k) for k, v in SHARES.items()]


def _grow(x: np.ndarray, bad: np.ndarray, most: int) -> list[tuple[int, str, float]]:
    """Conditions that together hold for bad rows only, each the one that gains most."""
    rule: list[tuple[int, str, float]] = []
    inside = np.ones(len(x), bool)
    while len(rule) < most and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best = (0.0, None, inside)
        for k in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[inside, k], np.linspace(0.005, 0.995, 100))):
                for sign in (">", "<="):
                    hit = inside & ((x[:, k] > cut) == (sign == ">"))
                    a, b = (bad & hit).sum(), (~bad & hit).sum()
                    gain = a * (np.log2(a / (a + b)) - np.log2(p / (p + n))) if a else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (k, sign, float(cut)), hit)
        if best[1] is None:
            break
        k, sign, cut = best[1]
        # Between the nearest rows on either side, so that a value a little beyond the seen ones is judged like them.
        rule.append((k, sign, float((x[x[:, k] <= cut, k].max() + x[x[:, k] > cut, k].min()) / 2)))
        inside = best[2]
    return rule


def _holds(rule: list[tuple[int, str, float]], x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for k, sign, cut in rule:
        out &= (x[:, k] > cut) == (sign == ">")
    return out


def learn_rules(x: np.ndarray, bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, least_precision: float = 0.95, least_rows: int = 5) -> list[list[tuple[int, str, float]]]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, take out what it covers, go on.

    A rule counts only if at least `least_precision` of the rows that it covers
    in either part are bad, so that good texts stay.
    """
    order = np.random.default_rng(0).permutation(len(x))
    x, bad = x[order], bad[order]
    growing = np.arange(len(x)) % 3 != 0
    left, rules = np.ones(len(x), bool), []
    for _ in range(most_rules):
        if (bad & left & growing).sum() < least_rows:
            break
        rule = _grow(x[left & growing], bad[left & growing], most_conditions)

        def worth(r: list) -> float:
            hit = _holds(r, x) & left & ~growing
            a, b = (bad & hit).sum(), (~bad & hit).sum()
            return (a - b) / (a + b) if a + b else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _holds(rule, x) & left
        if not rule:
            break
        if bad[hit].sum() >= least_rows and all(bad[h].mean() >= least_precision for h in (hit & growing, hit & ~growing) if h.any()):
            rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[list[tuple[int, str, float]]]) -> Column:
    """The rules as one ordered conditional: the number of the first that holds, or null if the text stays."""
    names = list(SHARES)
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for k, sign, cut in rule:
            holds &= F.col(names[k]) > cut if sign == ">" else F.col(names[k]) <= cut
        out = F.when(holds, number).otherwise(out)
    return out


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 20_000) -> DataFrame:
    """Judges every text by fixed limits and by rules learned from labels (id_col, quality: 1 good, 0 bad).

    Returns for every row `id`, `place` (a hash of id and text), COUNTS, SHARES,
    `base_failed` (fewer than ten words, or over a fifth of them repeated), `rule`
    (number of the learned rule that rejects it, or null) and `kept`. The rules
    are fitted on at most `most_rows` labelled rows that pass the fixed limits, those
    with the least hashes.
    Without labels of both kinds only the fixed limits count. A null text is empty
    and fails.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = add_counts(source.withColumn("place", F.xxhash64("id", "text")))
    counts = stored(counts.select("*", *_shares()), f"{new_workspace(spark, 'quality')}/counts")
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counts = counts.withColumn("base_failed", base)
    marked = labels.where("quality is not null").select(F.col(id_col).cast("long").alias("id"), (F.col("quality") == 0).alias("bad"))
    sample = counts.where("not base_failed").join(marked, "id").orderBy(F.xxhash64("id", F.lit(1)), "place").limit(most_rows).select(*SHARES, "bad").collect()
    table = np.array([tuple(map(float, row)) for row in sample]).reshape(len(sample), len(SHARES) + 1)
    bad = table[:, -1] > 0
    rules = learn_rules(table[:, :-1], bad) if bad.any() and not bad.all() else []
    judged = counts.withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether it is good enough to train on."""
    found = judge_quality(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", "rule")
