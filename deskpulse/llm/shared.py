"""Folders that the driver and all executors see, and keys for rows."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import checkpoint_dir, delete_path

_open: list[list[str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the session's checkpoint folder
    (``spark.checkpoint.dir`` or the context's)."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if _open:
        _open[-1].append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: it is computed
    once, and a lost executor's part of it is read again, not recomputed."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that operators make inside the ``with`` block at its
    end. Results needed later must be written by then, to a folder of their own."""
    _open.append([])
    try:
        yield
    finally:
        for path in _open.pop():
            delete_path(spark, path)


def has_own_keys(rows: DataFrame, key: str, all_rows: bool = False) -> bool:
    """Whether no ``key`` is repeated and, with ``all_rows``, none is null."""
    odd = F.col("count") > 1
    odd = odd | F.col(key).isNull() if all_rows else odd & F.col(key).isNotNull()
    return rows.groupBy(key).count().where(odd).isEmpty()


def with_row_numbers(rows: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """Add a ``long`` column that no two rows share and that ascends with
    ``key`` (nulls first), a hash of ``text`` and the place in the table. The
    result is stored, so the numbers stay as they are."""
    order = [F.col(key), F.xxhash64(text), F.col(name)]
    placed = rows.withColumn(name, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.withColumn(name, F.monotonically_increasing_id()), "numbered")
