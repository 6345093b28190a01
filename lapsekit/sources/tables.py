"""Schema-checked table reads and the clean, one-row-per-customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsekit.sources.schemas import CUSTOMER_SCHEMA, KEY, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise when a required column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet with an explicit schema after checking the file's own schema.

    The footer check is metadata only; the read itself then uses the fixed
    schema, so a changed file can never silently widen or null a column.
    """
    check_schema(spark.read.parquet(path).schema, schema, what)
    return spark.read.schema(schema).parquet(path)


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read a headed CSV export with an explicit schema; absent columns fail."""
    header = spark.read.option("header", True).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{what}: missing column(s) {', '.join(missing)}")
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: directories as they are, a single file as a one-file glob.

    The stream source lists a directory (or glob) for new files; a table
    stored as one file is matched by a glob that names exactly that file.
    """
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its fixed schema."""
    return read_parquet_checked(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], name)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping column order."""
    return df.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def distinct_customers(raw: DataFrame, key: str = KEY) -> DataFrame:
    """One row per customer key, with NaN read as NULL.

    Repeated export rows share their key and all values, so keeping one row
    per key is exact.  The aggregate runs partially before the shuffle on the
    key, and later per-customer work can reuse that hash partitioning.
    """
    return nan_to_null(raw).dropDuplicates([key])


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean customer table: the raw export read by schema, one row per key."""
    return distinct_customers(read_table(spark, tables_dir, "card_customers"))


def newer_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of a later export of the same customers."""
    return distinct_customers(read_table(spark, tables_dir, "newer_customers"))


def raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_customers")


__all__ = [
    "CUSTOMER_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "customers",
    "distinct_customers",
    "nan_to_null",
    "newer_customers",
    "raw_customers",
    "read_csv_checked",
    "read_parquet_checked",
    "read_table",
    "table_path",
]
