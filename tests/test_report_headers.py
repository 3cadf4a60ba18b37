"""Report files whose headers, names or quantities differ from the usual."""

import os

import pytest

from lotwise.sources.files import MissingColumnsError, matching_files, read_shipments_csv
from lotwise.sources.tables import read_table


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_columns_are_read_by_name_and_quantities_with_decimals(spark, scratch):
    write(scratch, "report 1.csv", "order_id,sku,qty,fc\no1,s1,1.0,BOM1\no2,s2,2,BOM1\n")
    write(scratch, "report 2.csv", "sku,order_id,fc,qty\ns3,o3,DEL4,3\ns4,o4,DEL4,1.5\n")
    rows = read_shipments_csv(spark, scratch).orderBy("seq").collect()
    assert [(r["seq"], r["order_id"], r["sku"], r["qty"], r["fc"]) for r in rows] == [
        (1, "o1", "s1", 1, "BOM1"), (2, "o2", "s2", 2, "BOM1"), (3, "o3", "s3", 3, "DEL4"), (4, "o4", "s4", None, "DEL4"),
    ]
    assert [os.path.basename(p) for p in matching_files(spark, scratch, "*(1).csv")] == []
    assert [os.path.basename(p) for p in matching_files(spark, scratch, "*1.csv")] == ["report 1.csv"]


def test_every_header_needs_the_required_columns(spark, scratch):
    write(scratch, "a.csv", "order_id,sku,qty,fc\no1,s1,1,BOM1\n")
    write(scratch, "b.csv", "order_id,sku,qty,carrier\no1,s1,1,X\n")
    with pytest.raises(MissingColumnsError, match="fc"):
        read_shipments_csv(spark, scratch)


def test_dataset_folder_under_a_uri_keeps_all_columns(spark, scratch):
    spark.createDataFrame([("s", 1)], "sku string, colour int").write.parquet(f"{scratch}/products")
    assert read_table(spark, f"file://{scratch}", "products", all_columns=True).columns == ["sku", "colour"]
