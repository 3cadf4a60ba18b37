"""Amount parsing and account rules, evaluated by Spark on odd inputs."""

import pytest
from pyspark.sql import functions as F

from lotwise.functions import account_name, account_number, parse_amount, route_region

AMOUNTS = [
    ("170", 170.0), (" 12.5 ", 12.5), ("\t7\t", 7.0), ("-3", -3.0), ("+4.", 4.0), (".5", 0.5),
    ("1e3", 1000.0), ("2E-1", 0.2), ("1,299.00", 0.0), ("n.a.", 0.0), ("", 0.0), ("   ", 0.0),
    (None, 0.0), ("inf", 0.0), ("NaN", 0.0), ("12d", 0.0), ("12f", 0.0), ("1.2.3", 0.0), ("--1", 0.0),
]


def test_parse_amount(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(AMOUNTS)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_amount("v").alias("x")).collect()}
    assert [got[i] for i in range(len(AMOUNTS))] == [x for _, x in AMOUNTS]


ACCOUNTS = [
    ("BOM5", "Maharashtra", "AMAZON(MAHARASHTRA)", "1234567890", "MAHARASHTRA"),
    ("PNQ3", "maharashtra", "AMAZON(MAHARASHTRA)", "1234567890", "MAHARASHTRA"),
    ("BOM5 ", "MAHARASHTRA", "AMAZON(MAHARASHTRA)", "1234567890", "MAHARASHTRA"),
    ("bom5", "MAHARASHTRA", "AMAZON(OMS)", "1234567891", None),
    ("BOM5", " Maharashtra", "AMAZON(OMS)", "1234567891", "MAHARASHTRA"),
    ("BOM5", "Gujarat", "AMAZON(OMS)", "1234567891", "MAHARASHTRA"),
    ("BLR7", "karnataka", "AMAZON(KARNATAKA)", "1234567892", "KARNATAKA"),
    ("AMD2", "GUJARAT", "AMAZON(GUJARAT)", "1234567894", "GUJARAT"),
    ("DEL4", "Haryana", "AMAZON(HARYANA)", "1234567893", "HARYANA"),
    ("DEL4", None, "AMAZON(OMS)", "1234567891", "HARYANA"),
    (None, "Haryana", "AMAZON(OMS)", "1234567891", None),
    ("MAA4", "Tamil Nadu", "AMAZON(OMS)", "1234567891", None),
    ("BLR7", "ಕರ್ನಾಟಕ", "AMAZON(OMS)", "1234567891", "KARNATAKA"),
]


@pytest.mark.parametrize("column", ["code1", "code2", "region"])
def test_account_rules(spark, column):
    df = spark.createDataFrame([(i, fc, st) for i, (fc, st, *_) in enumerate(ACCOUNTS)], "i int, fc string, st string")
    out = df.select(
        "i", account_name("fc", "st").alias("code1"), account_number("fc", "st").alias("code2"),
        route_region("fc").alias("region"),
    )
    got = {r.i: r[column] for r in out.collect()}
    index = {"code1": 2, "code2": 3, "region": 4}[column]
    assert [got[i] for i in range(len(ACCOUNTS))] == [row[index] for row in ACCOUNTS]
    assert out.where(F.col("code1").isNull() | F.col("code2").isNull()).count() == 0
