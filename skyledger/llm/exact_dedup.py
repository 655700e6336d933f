"""Exact deduplication as a stream over keyed state that never expires.

The state, on local disks with copies in the shared folder, holds for each digest
of a normalised text the row that stays, as its identifier and the place where its
text lies, and how many rows had it. Texts themselves never enter the state. Where
a digest is hit again, the full texts are compared, so that two texts with one
digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.expressions import lower_ascii
from skyledger.llm.storage import stored
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

#: State on disk, without room set aside for logs: there are many small stores, one for each partition.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def keep_latest(spark: SparkSession, arrivals: str, schema: str, state: str) -> DataFrame:
    """The state after all files of `arrivals` (digest, id, place): one row per digest.

    Run again on the same folders, it takes in new files only and goes on from the
    state it has. Each batch appends the digests that it touched, and the last
    entry of a digest counts; a batch that is written again replaces itself.
    """
    before = {k: spark.conf.get(k, None) for k in _STATE}
    for k, v in _STATE.items():
        spark.conf.set(k, v)
    try:
        stream = spark.readStream.schema(schema).parquet(arrivals)
        held = stream.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("group_size"))

        def append(batch: DataFrame, number: int) -> None:
            batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{state}/kept/part={number}")

        query = held.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{state}/log").trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    entries = spark.read.schema("digest string, keep struct<id: bigint, place: bigint>, group_size long, batch int").parquet(f"{state}/kept")
    latest = entries.groupBy("digest").agg(F.max(F.struct("batch", "group_size", "keep")).alias("last"))
    return latest.select("digest", F.col("last.keep.id").alias("keep_id"), F.col("last.keep.place").alias("keep_place"), F.col("last.group_size"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups of rows whose texts are equal once A-Z are read as a-z; null is an empty text.

    Returns for every row `id`, `place` (a hash of id and text that tells rows
    with one id apart), `digest`, `keep_id`, `keep_place`, `group_size` and `kept`.
    The row with the greatest id stays; rows without an id stay only among
    themselves. Rows equal in id and text all have `kept` true if theirs stays.
    """
    work = new_workspace(spark, "exact-duplicates")
    text = lower_ascii(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    source = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    source = source.select("id", F.xxhash64("id", "text").alias("place"), digest(F.col("text")).alias("digest"), "text")
    arrivals = stored(source.select("digest", "id", "place"), f"{work}/arrivals")
    kept = stored(keep_latest(spark, f"{work}/arrivals", "digest string, id long, place long", f"{work}/state"), f"{work}/kept")

    # Full texts of all hits, equal ones joined within each task before they move.
    hits = source.join(kept.where("group_size > 1").select("digest"), "digest", "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n"))
    clashes = stored(
        texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), f"{work}/clashes"
    )
    found = arrivals.join(kept, "digest")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest").select("digest", "text", "keep", "n")
        apart = source.join(apart, ["digest", "text"]).select(
            "digest", "id", "place", F.col("keep.id").alias("keep_id"), F.col("keep.place").alias("keep_place"), F.col("n").alias("group_size")
        )
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.withColumn("kept", F.col("place") == F.col("keep_place"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the copy that stays and the size of its group."""
    found = exact_duplicates(spark, read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
