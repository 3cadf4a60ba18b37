"""Input tables: explicit schemas and readers for a collection of datasets.

A collection root holds one dataset per input (``shipments``, ``billed``,
``products``, ``order_lines``, ``b2c``, ``b2b``, ``stock``), as Parquet by
default, and optionally ``lot_receipts``, which dates the stock's lots.  Readers select columns by name, so extra source columns are
ignored and Parquet pushes down projections and filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lotwise.config import REQUIRED_COLUMNS

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shipments": _schema(
        ("seq", L), ("shipment_item_id", S), ("order_id", S), ("shipment_date", TS),
        ("sku", S), ("qty", L), ("fc", S), ("carrier", S), ("tracking_number", S),
        ("ship_postal_code", S),
    ),
    "billed": _schema(
        ("order_id", S), ("sku", S), ("qty", L), ("fc", S), ("shipment_date", TS),
        ("fulfilment_ref", S),
    ),
    "products": _schema(
        ("seq", L), ("sku", S), ("stock_sku", S), ("moq", L), ("product_name", S),
        ("category", S), ("hsn_code", S), ("gst_rate", D),
    ),
    "order_lines": _schema(
        ("seq", L), ("order_id", S), ("purchase_date", TS), ("last_updated_date", TS),
        ("order_status", S), ("fulfillment_channel", S), ("product_name", S), ("sku", S),
        ("asin", S), ("item_status", S), ("quantity", L), ("currency", S),
        ("item_price", S), ("item_tax", S), ("shipping_price", S), ("gift_wrap_price", S),
        ("item_promotion_discount", S), ("ship_promotion_discount", S), ("ship_city", S),
        ("ship_state", S), ("ship_postal_code", S),
    ),
    "b2c": _schema(
        ("seq", L), ("invoice_number", S), ("invoice_date", TS), ("transaction_type", S),
        ("order_id", S), ("sku", S), ("quantity", L), ("invoice_amount", D),
        ("ship_to_city", S), ("ship_to_state", S), ("ship_to_postal_code", S),
    ),
    "b2b": _schema(
        ("seq", L), ("invoice_number", S), ("invoice_date", TS), ("transaction_type", S),
        ("order_id", S), ("sku", S), ("quantity", L), ("invoice_amount", D),
        ("buyer_name", S), ("buyer_tax_id", S), ("bill_to_state", S), ("ship_to_state", S),
    ),
    "stock": _schema(
        ("seq", L), ("region", S), ("stock_sku", S), ("scancode", S), ("mrp", D),
        ("stock", L), ("last_counted", TS),
    ),
    "lot_receipts": _schema(
        ("seq", L), ("region", S), ("scancode", S), ("received_at", TS), ("expires_at", TS), ("units", L),
    ),
}

KNOWN_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of dataset ``name`` under a collection root."""
    single = os.path.join(root, f"{name}.{fmt}")
    return single if os.path.exists(single) or "://" in root else os.path.join(root, name)


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", *, all_columns: bool = False
) -> DataFrame:
    """Read dataset ``name`` from a collection root, keeping every row as stored.

    Unknown names fail with an error naming them.  Parquet datasets are read
    with their stored schema (so a mistyped column can be reported by
    ``validate_inputs``) and, unless ``all_columns`` is set, projected to the
    known columns they hold.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(KNOWN_TABLES)}")
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        try:
            df = spark.read.parquet(path)
        except AnalysisException:
            # Only Spark can list a folder behind a URI, so the folder's other name is tried.
            if "://" not in root:
                raise
            df = spark.read.parquet(os.path.join(root, name))
    else:
        df = spark.read.format(fmt).schema(SCHEMAS[name]).load(path)
    if all_columns:
        return df
    known = [f.name for f in SCHEMAS[name].fields if f.name in df.columns]
    return df.select(*known)


def read_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven inputs of the billing job from one collection root."""
    return {name: read_table(spark, root, name, fmt) for name in REQUIRED_COLUMNS}


def with_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Cast the columns of dataset ``name`` to its declared schema (by name)."""
    fields = [f for f in SCHEMAS[name].fields if f.name in df.columns]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in fields])
