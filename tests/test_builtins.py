"""Conformance of the Spark built-ins the jobs rely on, and of the UDF and array helpers."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from riverbend.functions import arrays
from riverbend.operators import udfs


def one(spark, expr):
    return spark.sql(f"SELECT {expr} AS v").first().v


def test_null_functions(spark):
    assert one(spark, "coalesce(NULL, 2, 3)") == 2
    assert one(spark, "nvl(NULL, 'x')") == "x"
    assert one(spark, "ifnull(NULL, 1)") == 1
    assert one(spark, "nullif(5, 5)") is None
    assert one(spark, "nvl2(NULL, 'a', 'b')") == "b"
    assert one(spark, "cast(isnull(NULL) AS int)") == 1


def test_conditional_bands(spark):
    df = spark.createDataFrame([(60000,), (70000,), (90000,), (95000,)], "salary int")
    band = (
        F.when(F.col("salary") < 70000, "Low").when(F.col("salary") <= 90000, "Medium").otherwise("High")
    )
    assert [r.b for r in df.select(band.alias("b")).collect()] == ["Low", "Medium", "Medium", "High"]
    assert one(spark, "decode(2, 1, 'one', 2, 'two', 'other')") == "two"


def test_greatest_least_skip_nulls(spark):
    assert one(spark, "greatest(1, NULL, 3)") == 3
    assert one(spark, "least(NULL, 2, 5)") == 2


def test_casts(spark):
    assert one(spark, "cast(3.9 AS int)") == 3
    assert one(spark, "try_cast('abc' AS int)") is None
    assert one(spark, "try_to_timestamp('2026-02-30 00:00:00')") is None


def test_epoch_conversions(spark):
    assert one(spark, "timestamp_millis(1767225600000)") == dt.datetime(2026, 1, 1)
    assert one(spark, "to_date(timestamp_millis(1767225600000))") == dt.date(2026, 1, 1)


def test_date_functions(spark):
    assert one(spark, "year(DATE'2026-05-17')") == 2026
    assert one(spark, "quarter(DATE'2026-05-17')") == 2
    assert one(spark, "trunc(DATE'2026-05-17', 'MM')") == dt.date(2026, 5, 1)
    assert one(spark, "datediff(DATE'2026-03-01', DATE'2026-02-01')") == 28
    assert one(spark, "add_months(DATE'2026-01-31', 1)") == dt.date(2026, 2, 28)
    assert one(spark, "date_add(DATE'2026-02-27', 2)") == dt.date(2026, 3, 1)


def test_string_functions(spark):
    assert one(spark, "upper(trim('  ab '))") == "AB"
    assert one(spark, "concat('a', 'b')") == "ab"
    assert one(spark, "split('a b', ' ')") == ["a", "b"]
    assert one(spark, "regexp_replace('(555) 123', '[^0-9]', '')") == "555123"
    assert one(spark, "md5('x')") == hashlib.md5(b"x").hexdigest()
    assert one(spark, "sha2('x', 256)") == hashlib.sha256(b"x").hexdigest()


def test_math_functions(spark):
    assert one(spark, "pow(2, 10)") == 1024.0
    assert one(spark, "sqrt(16)") == 4.0
    assert one(spark, "ln(0)") is None
    assert one(spark, "round(2.5)") == Decimal("3")
    assert one(spark, "abs(-2)") == 2
    assert one(spark, "floor(-1.5)") == -2
    assert one(spark, "pmod(-7, 3)") == 2


def test_json_path_and_flatten(spark):
    assert one(spark, """try_variant_get(parse_json('{"a": {"b": 5}}'), '$.a.b', 'int')""") == 5
    rows = spark.sql("SELECT pos, col FROM (SELECT posexplode(array('x', 'y')))").collect()
    assert [(r.pos, r.col) for r in rows] == [(0, "x"), (1, "y")]


def test_array_helpers(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [1.0, 1.0, 1.0, 1.0, 1.0, 1.0])], "a array<double>, b array<double>")
    r = df.select(
        arrays.element("a", 0).alias("first"),
        arrays.element("a", -1).alias("last"),
        arrays.element("a", 9).alias("missing"),
        arrays.slice_range("a", 1, 5, 2).alias("strided"),
        arrays.mask("a", lambda x: x > 4).alias("masked"),
        arrays.add("a", "b").alias("summed"),
        arrays.scale("a", 2.0).alias("scaled"),
        arrays.mean("a").alias("mean"),
        arrays.median("a").alias("median"),
        arrays.reshape("a", 3).alias("grid"),
        F.flatten(arrays.reshape("a", 2)).alias("flat"),
    ).first()
    assert (r.first, r.last, r.missing) == (1.0, 6.0, None)
    assert r.strided == [2.0, 4.0] and r.masked == [5.0, 6.0]
    assert r.summed == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0] and r.scaled[-1] == 12.0
    assert (r.mean, r.median) == (3.5, 3.5)
    assert r.grid == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]] and r.flat == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_udf_helpers(spark):
    df = spark.createDataFrame([(900000,), (500000,), (10,)], "cases long")
    band = udfs.apply_function(lambda c: "Very High" if c > 800000 else ("High" if c > 400000 else "Moderate"), "string")
    assert [r.b for r in df.select(band("cases").alias("b")).collect()] == ["Very High", "High", "Moderate"]
    words = udfs.split_words(spark.createDataFrame([("a  b c",)], "t string"), "t")
    assert [r.word for r in words.collect()] == ["a", "b", "c"]
    doubled = udfs.map_rows(df, lambda pdf: pd.concat([pdf, pdf]), "cases long")
    assert doubled.count() == 6
    kv = spark.createDataFrame([("k", i) for i in range(100)] + [("j", 5)], "k string, v long")
    got = {r.k: r.v for r in udfs.reduce_by_key(kv, ["k"], "v", lambda s: int(s.max()), "k string, v long").collect()}
    assert got == {"k": 99, "j": 5}
