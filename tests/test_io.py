"""Round trips through report files, a private database, the report writer
and the stock snapshot."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.config import DEMAND_COLUMNS, LINE_COLUMNS
from lotwise.plans.billing import BillingRun
from lotwise.sources import files, sinks
from lotwise.sources.tables import read_inputs, read_table

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_csv_round_trip_keeps_rows_and_file_order(spark, root, scratch):
    ship = read_table(spark, root, "shipments")
    files.write_delimited(ship.repartitionByRange(3, "seq").sortWithinPartitions("seq").drop("seq"), scratch)
    back = files.read_shipments_csv(spark, scratch)
    cols = [c for c in ship.columns if c != "seq"]
    blank_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in ship.select(*cols).dtypes]
    assert _rows(back.select(*blank_as_null), cols) == _rows(ship.select(*blank_as_null), cols)
    got_ids = [r.shipment_item_id for r in back.orderBy("seq").select("shipment_item_id").collect()]
    exp_ids = [r.shipment_item_id for r in ship.orderBy("seq").select("shipment_item_id").collect()]
    assert got_ids == exp_ids
    assert back.select("seq").distinct().count() == back.count()


def test_tsv_keeps_amount_text(spark, root, scratch):
    lines = read_table(spark, root, "order_lines")
    files.write_delimited(lines.orderBy("seq").drop("seq").coalesce(1), scratch, sep="\t")
    back = files.read_orders_tsv(spark, scratch)
    got = sorted(r.item_price or "" for r in back.select("item_price").collect())
    exp = sorted(r.item_price or "" for r in lines.select("item_price").collect())
    assert got == exp


def test_file_names_may_hold_pattern_characters(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name in ("report [1].csv", "report {a,b}*.csv"):
        with open(f"{scratch}/in/{name}", "w") as out:
            out.write("order_id,sku,qty,fc\no1,k,2,BOM1\n")
    assert [r["qty"] for r in files.read_shipments_csv(spark, f"{scratch}/in").collect()] == [2, 2]


def test_missing_header_column_fails(spark, scratch):
    spark.createDataFrame([("a", "b")], "order_id string, sku string").coalesce(1).write.option("header", True).csv(scratch + "/x")
    with pytest.raises(files.MissingColumnsError):
        files.read_shipments_csv(spark, scratch + "/x")


def test_glob_reads_first_file_only(spark, scratch):
    # Made-up tax report rows for the test.
    for name, rows in [("GST_MTR_B2C-2.csv", [(3, "o3", "Goa")]), ("GST_MTR_B2C-1.csv", [(1, "o1", "Kerala")]),
                       ("GST_MTR_B2B-1.csv", [(9, "o9", "Bihar")])]:
        d = f"{scratch}/stage-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, "seq bigint, order_id string, ship_to_state string").coalesce(1).write.option("header", True).csv(d)
        part = [f for f in os.listdir(d) if f.startswith("part-")][0]
        os.rename(os.path.join(d, part), os.path.join(scratch, name))
    cols = {"seq": T.LongType(), "order_id": T.StringType(), "ship_to_state": T.StringType()}
    assert [tuple(r) for r in files.read_glob(spark, scratch, "GST_MTR_B2C*.csv", cols).collect()] == [(1, "o1", "Kerala")]
    assert files.read_glob(spark, scratch, "GST_MTR_B2C*.csv", cols, first_only=False).count() == 2
    assert files.read_glob(spark, scratch, "NOTHING*.csv", cols).count() == 0


def _files(folder):
    return sorted(os.path.relpath(os.path.join(at, f), folder) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def _report_frames(spark, rows):
    """Made-up demand and lines; the first of ``rows`` is an error, the others are clean."""
    values = {"order_id": F.col("id").cast("string"), "sku": F.lit("k"), "region": F.when(F.col("id") % 2 == 0, "GUJARAT").otherwise("HARYANA")}
    table = spark.range(rows)
    make = lambda df, columns: df.select(*[values.get(c, F.lit(None)).cast(sinks.COLUMN_TYPES.get(c, T.StringType())).alias(c) for c in columns])
    return make(table, DEMAND_COLUMNS), make(table.where("id > 0"), LINE_COLUMNS), make(table.where("id = 0"), LINE_COLUMNS)


@pytest.mark.parametrize("stop_at", range(5))
def test_report_recovers_from_a_stop_at_any_write(spark, scratch, monkeypatch, stop_at):
    sinks.write_report(spark, scratch, *_report_frames(spark, 9))
    writes = iter(range(5))

    def stopping(write):
        def run(*args, **kwargs):
            if next(writes) == stop_at:
                raise KeyboardInterrupt
            write(*args, **kwargs)
        return run

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_dataset", stopping(sinks.write_dataset))
        patched.setattr(sinks, "set_status", stopping(sinks.set_status))
        with pytest.raises(KeyboardInterrupt):
            sinks.write_report(spark, scratch, *_report_frames(spark, 6))
    if stop_at:
        with pytest.raises(sinks.IncompleteReportError):
            sinks.read_report(spark, scratch)
    else:
        assert sinks.read_report(spark, scratch)["demand"].count() == 9

    sinks.write_report(spark, scratch, *_report_frames(spark, 4))
    found = {name: sorted(r["order_id"] for r in df.collect()) for name, df in sinks.read_report(spark, scratch).items()}
    assert found == {"demand": ["0", "1", "2", "3"], "clean": ["1", "2", "3"], "errors": ["0"]}


def test_reports_replace_each_other(spark, scratch):
    frames = [df.coalesce(1) for df in _report_frames(spark, 5)]
    sinks.write_report(spark, scratch, *frames)
    first = _files(scratch)
    sinks.write_report(spark, scratch, *frames)
    second = _files(scratch)
    assert len(first) == len(second) == 5 and not set(first) & set(second)
    assert {name for name in os.listdir(scratch)} == {"demand", "clean", "errors", "status"}


def test_report_without_lines_reads_back(spark, scratch):
    demand, clean, errors = _report_frames(spark, 3)
    sinks.write_report(spark, scratch, demand, clean.where("false"), errors.where("false"))
    back = sinks.read_report(spark, scratch)
    assert [back[name].count() for name in ("demand", "clean", "errors")] == [3, 0, 0]
    assert back["clean"].columns == list(LINE_COLUMNS)


def test_billing_run_keeps_its_demand_by_column(spark, root):
    assert all(path.endswith(".parquet") for path in BillingRun(read_inputs(spark, root)).demand.inputFiles() or [""])


def test_stock_snapshot_replaces_whole_table(spark, root, scratch):
    stock = read_table(spark, root, "stock")
    ns = f"ns_{uuid.uuid4().hex[:8]}"
    sinks.publish_stock_snapshot(spark, stock, "snap", ns, f"{scratch}/{ns}.db")
    sinks.publish_stock_snapshot(spark, stock, "snap", ns, f"{scratch}/{ns}.db")
    assert spark.table(f"{ns}.snap").count() == stock.count()
    smaller = stock.where(F.col("region") == "GUJARAT")
    sinks.publish_stock_snapshot(spark, smaller, "snap", ns)
    assert spark.table(f"{ns}.snap").count() == smaller.count()
