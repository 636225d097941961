"""Small helpers that the operators share: cut lineage, checked broadcasts, packed columns."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from dosewise.workspace import shared_root

BROADCAST_BYTES = 64 << 20
SLICE_BYTES = 4 << 20


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that have an id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("doc_id is not null")


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where lost executors cannot take it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: Column | int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a settled ``df`` for broadcast if its measured size allows it; else leave the join to the planner."""
    width = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(width.cast("long")).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(df) if total <= max_bytes else df


def parts_of(spark: SparkSession) -> int:
    """Groups to deal packed rows into: four for each shuffle partition, which is sized to the input."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of about ``SLICE_BYTES``, so that what is made from them stays small."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(SLICE_BYTES, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def give_back() -> None:
    """Return freed memory to the system; the allocator would keep what lies below anything still in use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:  # only glibc has it
        trim(0)


def with_column(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` and one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def pack(values: np.ndarray) -> bytes:
    """Values as bytes, by planes of 16 bits, so that unused high planes compress away."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint16).reshape(len(values), -1).T.tobytes()


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All values of a column of packed arrays, in row order."""
    width = np.dtype(dtype).itemsize // 2
    rows = [
        np.frombuffer(
            x.as_buffer(), np.uint16
        ).reshape(width, -1).T for x in column if x.is_valid and len(x.as_buffer())
    ]
    if not rows:
        return np.zeros(0, dtype)
    return np.ascontiguousarray(np.concatenate(rows)).view(dtype).ravel()


def cut(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of equal values in a sorted array: starts and ends."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    return starts, np.append(starts[1:], len(keys))
