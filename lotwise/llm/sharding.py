"""Shuffled training shards, written by a two-pass external shuffle.

Pass one scatters rows over buckets that fit a task's memory, by seeded
hashes of the row's id.  Pass two shuffles each bucket (Fisher-Yates) and
writes it.  A row's shard depends on its id and the number of shards alone:
every shard draws a hash for the id and the highest wins, so one more shard
only takes rows into itself and moves none between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes that one bucket holds on average.
BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, whose hash of ``key`` is highest."""
    draws = [F.struct(F.xxhash64(key, F.lit(n)).alias("draw"), F.lit(n).alias("shard")) for n in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 8,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows of ``docs`` to ``path`` in ``shards`` shuffled shards.

    The files lie in one folder for each shard and hold ``row`` (the input row
    as a struct) and ``slot``, its place in the shard, from 0 without gaps.
    Returns the written table.  Rows whose id is NULL are placed by their
    text; a NULL text has no bytes.  The same rows, seed and number of shards
    put the same rows in each shard on every run; their slots also depend on
    how many partitions Spark deals the buckets to.
    """
    text, key = F.col(text_column), F.coalesce(F.col(id_column).cast("string"), F.col(text_column))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    place = [
        shard_of(key, shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)).alias("bucket"),
    ]
    # How many rows of the shard lie in earlier buckets.
    counts = docs.select(*place).groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    starts = counts.selectExpr(
        "shard", "bucket", "sum(rows) over (partition by shard order by bucket) - rows as start"
    )
    placed = docs.select(*place, F.struct(F.xxhash64(F.lit(seed), key, text).alias("order"), F.struct("*").alias("row")).alias("item"))
    filled = placed.groupBy("shard", "bucket").agg(F.collect_list("item").alias("items"))
    # Rows arrive in any order; sorting first makes the seeded shuffle repeatable.
    dealt = filled.join(starts, ["shard", "bucket"]).select(
        "shard", "start", F.posexplode(F.shuffle(F.array_sort("items", _by_order), seed)).alias("at", "item")
    )
    dealt.select("shard", (F.col("start") + F.col("at")).alias("slot"), "item.row").write.partitionBy("shard").parquet(path)
    schema = dealt.select((F.col("start") + F.col("at")).alias("slot"), "item.row", "shard").schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def _by_order(a: Column, b: Column) -> Column:
    return F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
