"""Licence notices found with a positional index of rare words.

The index holds the words of each notice template with their places. A word's
weight is its inverse document frequency in the corpus. Of the words of a text
only the rarest word of each key phrase is looked up; its posting says where the
template would start. At each such place the key phrase must stand word for word,
and the share of the template's other words that stand where they should, by
weight, is the score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.expressions import let, lower_ascii
from skyledger.sources.tables import read_table

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence by themselves.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Notices: label, key phrase that must stand in full, and the notice around it.
TEMPLATES = [
    ("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("mit", "mit license", "released under the mit license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
]


def text_words(text: Column) -> Column:
    """Words of a text: runs of a-z, 0-9 and all characters outside ASCII, A-Z read as a-z."""
    return F.filter(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), _BREAKS), lambda w: w != "")


def word_weights(words: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency, over all rows of the column `words`, of each word of the templates."""
    vocabulary = sorted({w for _, _, notice in templates for w in notice.split()})
    seen = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    found = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}  # at most one row for each word of the templates
    total = words.count()
    return {w: math.log((total + 1) / (found.get(w, 0) + 0.5)) for w in vocabulary}


def _hits(words: Column, templates: list[tuple[str, str, str]], weights: dict[str, float]) -> Column:
    """Every place where a key phrase stands: (start, template, score)."""
    anchors: dict[str, list[Column]] = {}
    for number, (_, phrase, notice) in enumerate(templates):
        key, around = phrase.split(), notice.split()
        rarest = max(range(len(key)), key=lambda k: (weights[key[k]], -k))
        first = next(k for k in range(len(around)) if around[k : k + len(key)] == key)
        whole = sum(weights[w] for w in around) or 1.0

        def hit(at: Column, ws: Column, number=number, key=key, around=around, rarest=rarest, first=first, whole=whole) -> Column:
            start = at - rarest
            stands = F.lit(True)
            for k in sorted(range(len(key)), key=lambda k: -weights[key[k]]):
                stands &= F.get(ws, start + k).eqNullSafe(F.lit(key[k]))
            matched = sum(F.when(F.get(ws, start - first + k).eqNullSafe(F.lit(w)), weights[w]).otherwise(0.0) for k, w in enumerate(around))
            return F.when(stands, F.struct(start.cast("long").alias("start"), F.lit(number).alias("template"), (matched / whole).alias("score")))

        anchors.setdefault(key[rarest], []).append(hit)

    def look_up(ws: Column) -> Column:
        places = F.filter(F.transform(ws, lambda w, k: F.when(w.isin(list(anchors)), F.struct(w.alias("w"), k.alias("at")))), lambda x: x.isNotNull())

        def postings(x: Column) -> Column:
            out = F.array().cast("array<struct<start:bigint,template:int,score:double>>")
            for word, hits in anchors.items():
                out = F.when(x["w"] == word, F.array(*(h(x["at"], ws) for h in hits))).otherwise(out)
            return out

        return F.filter(F.flatten(F.transform(places, postings)), lambda h: h.isNotNull())

    return look_up(words)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Licence notices in every whole text.

    Returns for every row `id`, `n_words`, `hits` (start word, label, key phrase
    and score of each place where a key phrase stands, in text order) and `score`,
    the greatest of them or 0. A null text is empty and has none.
    """
    words = docs.select(F.col(id_col).cast("long").alias("id"), text_words(F.col(text_col)).alias("words"))
    weights = word_weights(words, templates)
    names = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase")) for label, phrase, _ in templates))
    anchored = F.exists("words", lambda w: w.isin(sorted({max(p.split(), key=lambda w: weights[w]) for _, p, _ in templates})))
    found = words.select("id", F.size("words").cast("long").alias("n_words"), F.when(anchored, _hits(F.col("words"), templates, weights)).alias("found"))
    named = let(names, lambda n: F.transform("found", lambda h: F.struct(h["start"].alias("start"), n[h["template"]]["label"].alias("label"), n[h["template"]]["phrase"].alias("phrase"), h["score"].alias("score"))))
    empty = F.array().cast("array<struct<start:bigint,label:string,phrase:string,score:double>>")
    return found.select("id", "n_words", F.sort_array(F.coalesce(named, empty)).alias("hits")).withColumn(
        "score", F.coalesce(F.array_max(F.transform("hits", lambda h: h["score"])), F.lit(0.0))
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document: how many places name one outright, the first and last, all labels and the best score."""
    found = scan_licenses(read_table(spark, sf_dir, "documents"))
    named = F.filter("hits", lambda h: h["phrase"].isin(list(PHRASES.values())))
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    return found.withColumn("named", named).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.get("named", F.lit(0))["start"].alias("first_word"),
        F.get("named", F.size("named") - 1)["start"].alias("last_word"),
        labels("named").alias("base_labels"),
        labels("hits").alias("labels"),
        F.least("score", F.lit(1.0)).alias("score"),
    )
