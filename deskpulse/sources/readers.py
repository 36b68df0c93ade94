"""Reading landed source tables.

A *connection* is a folder that holds one Parquet dataset per source table,
named ``<table>.parquet``. Several connections (one per helpdesk account) are
unioned, and every row carries the account it came from in
``source_relation``. Ids are unique only within an account, so every key in
the library includes ``source_relation``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.session import path_exists
from deskpulse.settings import PassthroughColumn
from deskpulse.sources.schemas import SOURCE_SCHEMAS


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_source(spark: SparkSession, folder: str, table: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read one source table of one connection with its declared schema.

    Columns the file lacks come back as typed nulls; a table the connection
    did not land comes back empty. ``extra_columns`` are undeclared columns
    to carry as strings (passthrough columns).
    """
    schema = SOURCE_SCHEMAS[table]
    if extra_columns:
        declared = {f.name for f in schema.fields}
        schema = T.StructType(
            schema.fields + [T.StructField(c, T.StringType(), True) for c in extra_columns if c not in declared]
        )
    path = table_path(folder, table)
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def union_sources(
    spark: SparkSession,
    connections: Mapping[str, str],
    table: str,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Read ``table`` from every connection and tag rows with their account.

    ``connections`` maps an account name to its folder. Rows that were landed
    with an account already (a shared multi-account landing) keep it; others
    get the connection's name. Shared reference tables (time zones) carry no
    account. A table found in no connection is empty.
    """
    frames = []
    for account, folder in connections.items():
        df = read_source(spark, folder, table, extra_columns)
        if "source_relation" in df.columns:
            df = df.withColumn("source_relation", F.coalesce(F.col("source_relation"), F.lit(account)))
        frames.append(df)
    if not frames:
        return empty_table(spark, SOURCE_SCHEMAS[table])
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def apply_passthrough(df: DataFrame, base: list[Column], specs: tuple[PassthroughColumn, ...]) -> DataFrame:
    """Select ``base`` plus the configured passthrough columns.

    Each spec is first renamed to its alias; its transform, which refers to
    the alias, is then applied. A configured column missing from the source
    comes through as a null string.
    """
    present = set(df.columns)
    extra = [
        (F.col(s.name) if s.name in present else F.lit(None).cast(T.StringType())).alias(s.alias or s.name)
        for s in specs
    ]
    out = df.select(*base, *extra)
    for spec in specs:
        if spec.transform_sql:
            alias = spec.alias or spec.name
            out = out.withColumn(alias, F.expr(spec.transform_sql))
    return out
