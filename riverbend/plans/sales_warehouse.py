"""Load the sales tables into warehouse types, after a check of their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns without which a table is of no use to its readers.
REQUIRED = {
    "customer": ("c_custkey", "c_name", "c_nationkey"),
    "supplier": ("s_suppkey", "s_name", "s_nationkey"),
    "part": ("p_partkey", "p_name"),
    "orders": ("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
    "lineitem": ("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"),
}
REPORT = "table_name string, column_name string, warehouse_type string, loaded_rows long, null_values long, nan_values long"


def require_columns(tables: Mapping[str, DataFrame], required: Mapping[str, tuple[str, ...]]) -> None:
    """Raise an error that names every required column that is missing."""
    missing = [f"{name}.{column}" for name, columns in required.items() for column in columns if column not in tables[name].columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def warehouse_type(kind: T.DataType) -> str:
    if isinstance(kind, T.IntegralType):
        return "bigint"
    return "double" if isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType) else "string"


def widened(df: DataFrame) -> DataFrame:
    """All columns in warehouse types: integers as bigint, floating-point numbers as double with NaN as NULL, others as text."""
    columns = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if warehouse_type(field.dataType) == "double":
            value = F.when(~F.isnan(value), value)
        columns.append(value.cast(warehouse_type(field.dataType)).alias(field.name))
    return df.select(*columns)


def load_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, required: Mapping = REQUIRED) -> DataFrame:
    """Replace the warehouse tables below ``target``, and report rows, NULLs and former NaNs of every loaded column.

    Nothing is written if a required column of any table is missing.
    """
    require_columns(tables, required)
    report = []
    for name, table in tables.items():
        widened(table).write.mode("overwrite").parquet(f"{target}/{name}")
        loaded = spark.read.parquet(f"{target}/{name}")
        nulls = loaded.agg(F.count("*"), *(F.count_if(F.col(f"`{c}`").isNull()) for c in loaded.columns)).first()
        floats = [f.name for f in table.schema if warehouse_type(f.dataType) == "double"]
        nans = dict(zip(floats, table.agg(*(F.count_if(F.isnan(f"`{c}`")) for c in floats)).first())) if floats else {}
        for field, missing in zip(table.schema, nulls[1:]):
            report.append((name, field.name, warehouse_type(field.dataType), nulls[0], missing, nans.get(field.name, 0)))
    return spark.createDataFrame(report, REPORT)


SALES_WAREHOUSE_LOAD = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS table_name, column_name,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'bigint'
            WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'double' ELSE 'string' END AS warehouse_type,
       count(*) AS loaded_rows, count(*) FILTER (value IS NULL OR value = 'nan' AND data_type IN ('FLOAT', 'DOUBLE')) AS null_values,
       count(*) FILTER (value = 'nan' AND data_type IN ('FLOAT', 'DOUBLE')) AS nan_values
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN (SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = '{name}') USING (column_name)
GROUP BY ALL"""
    for name in REQUIRED
)
