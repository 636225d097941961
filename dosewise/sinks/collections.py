"""Document collections: named result sets that one or more jobs write.

A :class:`CollectionStore` says where collections live. With
``format="json"`` each collection is a JSON-lines folder under ``root``,
written with NULL fields kept so that documents of different shapes read
back with every field. With ``format="mongodb"`` (the MongoDB Spark
connector must be on the classpath) the caller's ``options`` carry the
connection and ``database``; the collection name is added per write.

``overwrite`` replaces a collection's content and ``append`` adds documents
to it. Both are idempotent to rerun in sequence: a job that first overwrites
and then appends leaves the same collection however often it is rerun,
including after a stop between the two writes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class CollectionStore:
    """A place for named document collections: a Spark data-source format and its options."""

    root: str | None = None
    format: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("a file-based collection store needs a root folder")
        return os.path.join(self.root, name)

    def writer_options(self, name: str) -> dict[str, str]:
        if self.format == "mongodb":
            return {**self.options, "collection": name}
        if self.format == "json":
            return {"ignoreNullFields": "false", **self.options}
        return dict(self.options)


def write_collection(df: DataFrame, store: CollectionStore, name: str, mode: str = "overwrite") -> None:
    """Write ``df`` as collection ``name``: ``overwrite`` replaces its content, ``append`` adds to it."""
    writer = df.write.format(store.format).mode(mode).options(**store.writer_options(name))
    if store.format == "mongodb":
        writer.save()
    else:
        writer.save(store.path(name))


def read_collection(spark: SparkSession, store: CollectionStore, name: str, schema: T.StructType) -> DataFrame:
    """Read collection ``name`` back with a declared schema; absent fields read as NULL."""
    reader = spark.read.format(store.format).schema(schema)
    if store.format == "mongodb":
        return reader.options(**store.options, collection=name).load()
    return reader.options(**store.options).load(store.path(name))
