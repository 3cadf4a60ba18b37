"""Joins whose physical strategy is chosen from measured sizes.

A dimension table (products, per-pool summaries) is broadcast only after a
bounded count proves it small.  Beyond that bound the join shuffles; keys
that carry a large share of the fact rows (one listing SKU may hold a third
of all shipments) are then salted so no single task receives them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# A join key is hot when it holds more fact rows than this.
HOT_KEY_MIN_ROWS = 1_000_000
# ... and more than this share of them all, so there can't be more than a thousand hot keys.
HOT_KEY_MIN_SHARE = 0.001
# Number of salt buckets a hot key is split into.
SALT_BUCKETS = 32


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return df.count() <= max_rows


def hot_keys(fact: DataFrame, keys: Sequence[str], min_rows: int) -> list[tuple]:
    """All join keys of ``fact`` above ``min_rows`` rows and the least share of a hot key."""
    min_rows = max(min_rows, fact.count() * HOT_KEY_MIN_SHARE)
    counted = (
        fact.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .count()
        .where(F.col("count") > min_rows)
    )
    return [tuple(r[k] for k in keys) for r in counted.collect()]


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str] | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    hot_key_min_rows: int = HOT_KEY_MIN_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join ``fact`` with a dimension ``dim`` on ``keys`` (NULL never matches).

    ``salt_by`` names fact columns that identify a fact row; they spread a hot
    key's rows over ``salt_buckets`` tasks deterministically, so a retried
    task sees the same split.
    """
    keys = list(keys)
    if has_at_most(dim, broadcast_max_rows):
        return fact.join(F.broadcast(dim), keys, how)
    hot = hot_keys(fact, keys, hot_key_min_rows) if salt_by else []
    if not hot:
        return fact.join(dim, keys, how)
    is_hot = F.struct(*keys).isin([F.struct(*[F.lit(v) for v in key]) for key in hot])
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
    ).otherwise(F.lit(0))
    fact_salted = fact.withColumn("_salt", salt.cast("int"))
    dim_salted = dim.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    return fact_salted.join(dim_salted, keys + ["_salt"], how).drop("_salt")
