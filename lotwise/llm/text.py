"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of a key filter in all, and in each of its rows; it never grows beyond 16 MB.
FILTER_BITS, ROW_BITS = 1 << 27, 1 << 15
# Text handled at once inside a Python task, in bytes; longer single texts pass whole.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``; any path Spark can read."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, worked out once for a row.

    Spark puts the expression of a column in place of its name, also inside
    functions over arrays, where it would be worked out for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_slices(batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into slices that hold about ``slice_bytes`` of text each.

    Between slices, memory that Arrow holds but no longer needs goes back to the system.
    """
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = pc.cumulative_sum(lengths.cast(pa.int64())).to_numpy()
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(ends.searchsorted(before + slice_bytes, side="right")))
        pa.default_memory_pool().release_unused()
        yield batch.slice(start, stop - start)
        start = stop


def text_function(work: Callable[[pa.Array], pa.Array], result: str) -> Callable[[Column], Column]:
    """``work`` as a column function of type ``result`` over texts, called with some megabytes at a time.

    Only the texts go to Python; the other columns of a row stay with Spark.
    """

    @F.arrow_udf(result)
    def call(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [work(part.column("text")) for part in text_slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else work(texts)

    # Spark would otherwise run it again for a filter on its result.
    return call.asNondeterministic()


def likely_among(rows: DataFrame, key: Column, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``key`` occurs in ``column`` of ``keys``, and a few others.

    A join after it shuffles far fewer rows.  All executors get one bit for
    each hash value, of a bounded number; more keys let more other rows pass.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
    hashed = keys.select(place(F.col(column)).alias("place"))
    bits = hashed.groupBy(F.floor(F.col("place") / ROW_BITS).alias("filter_row")).agg(
        F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("filter_bits")
    )
    bit = place(key) % ROW_BITS
    byte = F.conv(F.hex(F.substring(F.col("filter_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(bits), F.floor(place(key) / ROW_BITS) == F.col("filter_row"))
    return joined.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("filter_row", "filter_bits")
