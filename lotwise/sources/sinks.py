"""Outputs of the billing job and the stock snapshot.

**Report.**  A run writes three datasets -- demand, clean lines (partitioned
by region) and error lines -- with the report's source headers, each in
place of the previous run's.  A small status dataset beside them names the
run and says whether all three are complete.  It turns incomplete before the
first dataset is touched and complete after the last, so nobody reads a mix
of two runs: after a stop, readers are told to wait until the job has run
again, which replaces everything the stopped run left.

**Stock snapshot.**  All regional stock is published as one table
partitioned by region, replacing the previous snapshot as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.config import DEMAND_COLUMNS, LINE_COLUMNS, SOURCE_HEADERS

STATUS = "status"
STATUS_SCHEMA = "run string, complete boolean"
# Column types of the report, for reading datasets back that may hold no rows.
COLUMN_TYPES = {
    "qty": T.LongType(), "moq": T.LongType(), "net_amt": T.DoubleType(), "mrp": T.DoubleType(), "alloc_qty": T.LongType(),
    "gross_amt": T.DoubleType(), "discount": T.DoubleType(), "lot_seq": T.LongType(), "shortage": T.BooleanType(),
}
REPORT = {"demand": DEMAND_COLUMNS, "clean": LINE_COLUMNS, "errors": LINE_COLUMNS}


class IncompleteReportError(RuntimeError):
    """The last billing run stopped while it was writing its report."""


def with_source_headers(df: DataFrame) -> DataFrame:
    """Rename canonical columns to the report's headers."""
    return df.select(*[F.col(c).alias(SOURCE_HEADERS.get(c, c)) for c in df.columns])


def from_source_headers(df: DataFrame) -> DataFrame:
    """Rename report headers back to canonical columns."""
    back = {v: k for k, v in SOURCE_HEADERS.items()}
    return df.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])


def write_dataset(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one dataset as Parquet, replacing whatever is at ``path``."""
    writer = with_source_headers(df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(SOURCE_HEADERS.get(partition_by, partition_by))
    writer.parquet(path)


def set_status(spark: SparkSession, out: str, run: str, complete: bool) -> None:
    """Record whether the report under ``out`` is complete, and whose it is."""
    status = spark.createDataFrame([(run, complete)], STATUS_SCHEMA)
    status.coalesce(1).write.mode("overwrite").parquet(f"{out}/{STATUS}")


def report_run(spark: SparkSession, out: str) -> str | None:
    """The run whose complete report lies under ``out``, or None."""
    try:
        found = spark.read.schema(STATUS_SCHEMA).parquet(f"{out}/{STATUS}").where("complete").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found[0]["run"] if found else None


def write_report(spark: SparkSession, out: str, demand: DataFrame, clean: DataFrame, errors: DataFrame) -> str:
    """Write the report under ``out`` in place of the previous one; returns the new run's id.

    The frames must not read from ``out``.  Give them materialised, so that
    the report is incomplete for the time of three writes only.
    """
    run = uuid.uuid4().hex
    set_status(spark, out, run, complete=False)
    for (name, columns), df in zip(REPORT.items(), (demand, clean, errors), strict=True):
        write_dataset(df.select(*columns), f"{out}/{name}", partition_by="region" if name == "clean" else None)
    set_status(spark, out, run, complete=True)
    return run


def read_report(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The report's three datasets with canonical column names.

    Raises :class:`IncompleteReportError` when no run has completed since the
    last one started writing.
    """
    if report_run(spark, out) is None:
        raise IncompleteReportError(f"no complete billing report under {out}; run the job again")
    frames = {}
    for name, columns in REPORT.items():
        schema = T.StructType([T.StructField(SOURCE_HEADERS[c], COLUMN_TYPES.get(c, T.StringType())) for c in columns])
        frames[name] = from_source_headers(spark.read.schema(schema).parquet(f"{out}/{name}")).select(*columns)
    return frames


def publish_stock_snapshot(
    spark: SparkSession,
    stock: DataFrame,
    table: str,
    namespace: str,
    location: str | None = None,
) -> DataFrame:
    """Publish ``stock`` as ``namespace.table`` partitioned by region.

    Creates the namespace when absent (at ``location`` if given) and
    replaces the previous snapshot as a whole.  Returns the published table.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    name = f"`{namespace}`.`{table}`"
    stock.write.mode("overwrite").partitionBy("region").format("parquet").saveAsTable(name)
    return spark.table(name)
