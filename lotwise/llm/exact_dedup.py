"""Exact deduplication of texts with keyed streaming state.

Arriving documents are reduced to a digest, their id and the place where the
content lies.  A stateful stream keeps one entry for each digest in a
disk-backed store and never expires it: the smallest id seen so far, the
place of its content, and how many rows carried the digest.  Rows whose
digest is held by more than one row are hits; their full texts are then
compared byte by byte, so two texts that only share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import work_folder, written

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Space set aside for logs in each of many small stores would exceed what they hold.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# White space of any kind and length counts as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_seen(arrivals: DataFrame) -> DataFrame:
    """The stateful step: per ``digest``, the first id, its content's place and the row count.

    ``arrivals`` may be a stream or a table with ``digest``, ``id`` and
    ``place``.  On a stream the result is an update stream.
    """
    return arrivals.groupBy("digest").agg(
        # NULL ids come last.
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")).alias("first"),
        F.count("*").alias("copies"),
    )


def label_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Find which rows hold equal texts and which row of each group stays.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``digest``, ``keep_id`` (smallest id of the rows with an equal text),
    ``group_size`` and ``kept``, true for exactly one row of each group.
    NULL texts count as empty and NULL ids as larger than any id.  Rows that
    repeat an id with an equal text are copies like any other.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content")
    ).withColumn("digest", digest(F.col("content")))
    state = _run_stream(source.select("digest", "id", F.input_file_name().alias("place")))

    hits = state.where("copies > 1").select("digest", F.col("first.id").alias("first_id"))
    found = written(
        source.join(hits.withColumn("hit", F.lit(True)), "digest", "left").select(
            "row", "id", "digest", F.when(F.col("hit"), F.col("content")).alias("content"), "first_id",
            F.coalesce("hit", F.lit(False)).alias("hit"), F.monotonically_increasing_id().alias("nr"),
        ),
        "copies",
    )
    originals = (
        found.where("hit and id <=> first_id").groupBy("digest").agg(F.min("content").alias("original"))
    )
    # Same bytes as the original: no variant; otherwise the text itself tells the rows apart.
    compared = written(
        found.where("hit")
        .join(originals, "digest")
        .select("nr", "id", "digest", F.when(F.col("content") != F.col("original"), F.col("content")).alias("variant")),
        "compared",
    )
    order = F.struct(F.col("id").isNull(), "id", "nr")
    groups = compared.groupBy("digest", "variant").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    same_group = (compared["digest"] == groups["digest"]) & compared["variant"].eqNullSafe(groups["variant"])
    decided = compared.join(groups, same_group).select("nr", F.col("best.id").alias("keep_id"), F.col("best.nr").alias("keep_nr"), "group_size")
    return found.join(decided, "nr", "left").select(
        "row",
        "digest",
        F.when(F.col("hit"), F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (~F.col("hit") | (F.col("nr") == F.col("keep_nr"))).alias("kept"),
    )


def _run_stream(arrivals: DataFrame) -> DataFrame:
    """Feed ``arrivals`` through the stateful step and return what its state holds."""
    spark = arrivals.sparkSession
    folder, checkpoint = work_folder(spark, "arrivals"), work_folder(spark, "digests")
    arrivals.write.parquet(folder)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = spark.readStream.schema(arrivals.schema).parquet(folder)
        query = (
            first_seen(stream).writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        first, copies = state.schema["value"].dataType.names  # in the order of first_seen's aggregates
        return written(
            state.select("key.digest", F.col("value")[first].alias("first"), F.col("value")[copies].alias("copies")),
            "state",
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
