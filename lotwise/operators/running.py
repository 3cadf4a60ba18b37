"""Running totals over ordered groups that may be very large.

A plain window ``partitionBy(group).orderBy(...)`` sends a whole group to one
task.  The stock pool of a best-selling product can hold a third of all
demand, so the running sums of the allocation are computed in two levels:

1. range-partition the rows by (group, order); each partition is a chunk,
   and within a group the chunks follow the order;
2. write that assignment to the shared checkpoint folder, so every later
   read and every retried task sees the same chunks, and the plan below it
   is cut;
3. total each (group, chunk) -- a small table -- and prefix those totals;
4. run the window per (group, chunk) and add the chunk's offset.

Each task then holds at most one range partition of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import materialize

_CHUNK = "_chunk"


def _combine(kind: str, offset: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(offset, F.lit(0)) + local
    if kind == "max":
        # greatest() skips NULL, so a missing offset or local value falls through.
        return F.greatest(offset, local)
    raise ValueError(f"unsupported running aggregate: {kind}")


def _agg(kind: str, c: Column) -> Column:
    return F.sum(c) if kind == "sum" else F.max(c)


def running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    *,
    peers: bool = False,
    chunks: int | None = None,
    chunked: bool = True,
) -> DataFrame:
    """Add one running aggregate column per entry of ``aggregates``.

    ``aggregates`` maps an output column to ``(kind, input column)`` with kind
    ``"sum"`` or ``"max"``.  The frame runs from the group's first row to the
    current row; with ``peers`` it also covers rows equal in ``order_cols``
    (a RANGE frame), which range partitioning keeps in one chunk.

    With ``chunked=False`` -- for callers that know every group fits one
    task -- it is a plain window, with no extra job.
    """
    if not chunked:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        window = (
            window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            if peers
            else window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.select(
            "*", *[_agg(kind, F.col(src)).over(window).alias(out) for out, (kind, src) in aggregates.items()]
        )
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols = list(group_cols), list(order_cols)

    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_cols + order_cols])
    ranged = materialize(ranged.withColumn(_CHUNK, F.spark_partition_id()))

    chunk_totals = ranged.groupBy(*group_cols, _CHUNK).agg(
        *[_agg(kind, F.col(src)).alias(f"_tot_{out}") for out, (kind, src) in aggregates.items()]
    )
    before = Window.partitionBy(*group_cols).orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        *group_cols,
        _CHUNK,
        *[_agg(kind, F.col(f"_tot_{out}")).over(before).alias(f"_off_{out}") for out, (kind, _) in aggregates.items()],
    )

    local = Window.partitionBy(*group_cols, _CHUNK).orderBy(*order_cols)
    local = (
        local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if peers
        else local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_local = ranged.select(
        "*",
        *[_agg(kind, F.col(src)).over(local).alias(f"_loc_{out}") for out, (kind, src) in aggregates.items()],
    )
    # Null-safe on the group columns: a NULL group is one group, as in a window.
    cond = [with_local[c].eqNullSafe(offsets[c]) for c in group_cols] + [
        with_local[_CHUNK] == offsets[_CHUNK]
    ]
    joined = with_local.join(offsets, cond, "left")
    out_cols = [with_local[c] for c in df.columns]
    result = joined.select(
        *out_cols,
        *[
            _combine(kind, F.col(f"_off_{out}"), F.col(f"_loc_{out}")).alias(out)
            for out, (kind, _) in aggregates.items()
        ],
    )
    return result
