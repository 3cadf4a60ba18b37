"""Pricing of allocated lines and the clean/error split.

All arithmetic is in double, in the job's operation order, and never
rounded: a line's error status is decided by exact comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import LINE_COLUMNS


def prorated_net(net_amt: Column, alloc_qty: Column, qty: Column) -> Column:
    """The demand's net amount shared by quantity: ``net * alloc / qty``,
    product first; NULL when any operand is NULL or ``qty`` is 0."""
    return F.try_divide(net_amt * alloc_qty.cast("double"), qty.cast("double"))


def gross_value(mrp: Column, alloc_qty: Column) -> Column:
    """List value of a line: MRP times allocated quantity."""
    return mrp * alloc_qty.cast("double")


def price_lines(lines: DataFrame) -> DataFrame:
    """Replace the demand ``net_amt`` by the line's share and add
    ``gross_amt`` and ``discount`` (list value minus net, an amount)."""
    priced = lines.withColumn("net_amt", prorated_net(F.col("net_amt"), F.col("alloc_qty"), F.col("qty")))
    priced = priced.withColumn("gross_amt", gross_value(F.col("mrp"), F.col("alloc_qty")))
    return priced.withColumn("discount", F.col("gross_amt") - F.col("net_amt"))


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def error_flags(net_amt: str = "net_amt", discount: str = "discount", alloc_qty: str = "alloc_qty") -> dict[str, Column]:
    """The six error tests, each never NULL (a comparison with NULL is false)."""
    net, disc, alloc = F.col(net_amt), F.col(discount), F.col(alloc_qty)
    return {
        "zero_net": _is_true(net == 0),
        "negative_discount": _is_true(disc < 0),
        "negative_alloc": _is_true(alloc < 0),
        "missing_alloc": alloc.isNull(),
        "missing_net": net.isNull(),
        "missing_discount": disc.isNull(),
    }


def is_error() -> Column:
    """True when any of the six error tests holds."""
    flags = list(error_flags().values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def with_outcome(priced: DataFrame) -> DataFrame:
    """Add ``outcome``: 'error' or 'clean', never NULL."""
    return priced.withColumn("outcome", F.when(is_error(), F.lit("error")).otherwise(F.lit("clean")))


def split_errors(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, error lines): every line lands in exactly one."""
    flagged = priced.withColumn("_error", is_error())
    clean = flagged.where(~F.col("_error")).drop("_error")
    errors = flagged.where(F.col("_error")).drop("_error")
    return clean, errors


def line_columns(df: DataFrame) -> DataFrame:
    return df.select(*LINE_COLUMNS)
