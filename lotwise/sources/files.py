"""Delimited report files: shipment CSV, all-orders TSV and tax reports.

Files are read as text columns selected by header name, so column order and
extra columns do not matter, then cast to the report's types.  File order
becomes an explicit ``seq``: rows are ordered by (file path, split start,
position within the split).  Each split's lines are counted, and a line's
number is its place in the split plus the lines of all earlier splits, so
rows are neither sorted nor moved between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lotwise.session import written
from lotwise.sources.tables import SCHEMAS

# Header columns a report file must have before the job reads it.
SHIPMENT_REQUIRED = ("order_id", "sku", "qty", "fc")
ORDER_REPORT_REQUIRED = (
    "sku",
    "item_status",
    "item_price",
    "shipping_price",
    "gift_wrap_price",
    "item_promotion_discount",
    "ship_promotion_discount",
)


class MissingColumnsError(ValueError):
    """A report lacks columns the job needs."""


def _delimited(
    spark: SparkSession, paths: str | Sequence[str], sep: str, required: Sequence[str], what: str
) -> DataFrame:
    """All files as text columns by header name, each row with its file and place in it.

    Files may order their columns differently; every header must hold the
    ``required`` columns.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
    )
    listed = spark.read.format("text").load(paths if isinstance(paths, str) else list(paths)).inputFiles()
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in map(_literal, map(unquote, listed)):
        by_header.setdefault(tuple(reader.csv(path).columns), []).append(path)
    parts = []
    for files in by_header.values():
        part = reader.csv(files)
        check_header(part, required, what)
        parts.append(
            part.select(
                "*",
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_line"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _literal(path: str) -> str:
    """``path`` with characters escaped that Spark would take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def check_header(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail when the header lacks any required column (exact names)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} header lacks required columns: {', '.join(missing)}")


def _with_file_order(df: DataFrame) -> DataFrame:
    """Add ``seq``: 1, 2, ... in file order (path, split start, line)."""
    # Written once, as another read might split the files elsewhere.
    rows = written(df, "report-rows")
    splits = rows.groupBy("_file", "_start").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    # A split's lines have consecutive numbers.
    offsets = splits.select("_file", "_start", (before + 1 - F.col("_first")).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), ["_file", "_start"]).withColumn("seq", F.col("_line") + F.col("_offset"))
    return numbered.drop("_file", "_start", "_line", "_offset")


def _parsed(text: F.Column, kind: T.DataType) -> F.Column:
    """``text`` as ``kind``; whole numbers may be written with decimals, as in ``1.0``."""
    if isinstance(kind, T.StringType):
        return text
    if not isinstance(kind, T.LongType):
        return text.try_cast(kind)
    number = text.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast(kind))


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name == "seq" or field.name not in df.columns:
            continue
        c = F.col(field.name)
        cols.append(_parsed(c, field.dataType).alias(field.name))
    return df.select(F.col("seq").cast("bigint"), *cols)


def read_report(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    *,
    sep: str = ",",
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a delimited report with a header into the typed columns of ``table``.

    Empty fields read as NULL; text is kept exactly as written.  ``seq``
    follows file order.  A header without ``required`` columns fails the read.
    """
    raw = _delimited(spark, paths, sep, required, table)
    return _typed(_with_file_order(raw), SCHEMAS[table])


def read_shipments_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The comma-separated fulfilment shipment report."""
    return read_report(spark, paths, "shipments", sep=",", required=SHIPMENT_REQUIRED)


def read_orders_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The tab-separated all-orders report; amounts stay text."""
    return read_report(spark, paths, "order_lines", sep="\t", required=ORDER_REPORT_REQUIRED)


def matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files in ``folder`` whose name matches ``pattern``, sorted by full path.

    Spark lists the folder; nothing is read.
    """
    try:
        listed = spark.read.option("pathGlobFilter", pattern).format("text").load(folder).inputFiles()
    except AnalysisException:
        return []
    return sorted(map(unquote, listed), key=lambda p: p.encode("utf-8"))


def read_glob(
    spark: SparkSession,
    folder: str,
    pattern: str,
    columns: Mapping[str, T.DataType],
    *,
    first_only: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read the report file(s) matching ``pattern`` in ``folder``.

    With ``first_only`` only the file whose full path sorts first (binary
    order) is read.  No matching file gives an empty result, not an error.
    ``columns`` selects and types the result, by header name.
    """
    files = matching_files(spark, folder, pattern)
    schema = T.StructType([T.StructField(n, t, True) for n, t in columns.items()])
    if not files:
        return spark.createDataFrame([], schema)
    chosen = files[:1] if first_only else files
    raw = _delimited(spark, chosen, sep, list(columns), pattern)
    out = []
    for name, dtype in columns.items():
        c = F.col(name)
        out.append(_parsed(c, dtype).alias(name))
    return raw.select(*out)


def write_delimited(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header; NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
