"""Sums of fixed-length count vectors that tasks gather from their rows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_SCHEMA = "name string, part int, counts binary"
_PART = 1 << 17


def vector_batches(named: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A task's vectors in ``VECTOR_SCHEMA``, cut into parts of equal length."""
    for name, counts in named.items():
        parts = [zlib.compress(counts[i : i + _PART].astype(np.int64).tobytes(), 1) for i in range(0, len(counts), _PART)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(parts), pa.string()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
            names=["name", "part", "counts"],
        )


def _sum_group(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(zlib.decompress(counts), np.int64) for counts in rows["counts"])
    return pd.DataFrame({"name": rows["name"].iloc[:1], "part": rows["part"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})


def sum_vectors(vectors: DataFrame) -> dict[str, np.ndarray]:
    """Sum the vectors of each name over all tasks.

    The sum runs on the executors in two steps, so that no task meets the
    vectors of all others. The driver receives one vector for each name; their
    number and length are fixed by the caller, whatever the size of the input.
    """
    salted = vectors.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(64)))
    partial = salted.groupBy("name", "part", "salt").applyInPandas(_sum_group, VECTOR_SCHEMA)
    parts = partial.groupBy("name", "part").applyInPandas(_sum_group, VECTOR_SCHEMA).collect()
    out: dict[str, list] = {}
    for row in sorted(parts, key=lambda r: (r["name"], r["part"])):
        out.setdefault(row["name"], []).append(np.frombuffer(zlib.decompress(row["counts"]), np.int64))
    return {name: np.concatenate(pieces) for name, pieces in out.items()}
