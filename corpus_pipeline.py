"""Turn raw documents into clean, tokenised training text.

Each stage takes the session, the documents that the stage before kept and the
data folder. All but the last return the columns of ``documents``:

1. toxicity: documents that the classifier rejects go;
2. near duplicates: of documents that are linked by similarity, the one with
   the smallest id stays;
3. leaks: documents with a benchmark item go;
4. secrets: credentials are replaced by their kind in brackets;
5. pieces: texts get their SentencePiece ids.

Further columns of ``documents`` pass through unchanged, whatever their names; of
``token_ids`` the last stage keeps its own. Rows that share a ``doc_id`` stay or go
together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.llm import decontaminate, pieces, secret_scan, similar, toxicity
from dosewise.llm.patterns import masked
from dosewise.llm.tables import broadcast_if_small, settled
from dosewise.sources import read_table
from dosewise.workspace import shared_path


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with plain names for all columns but id and text, so that those of an operator cannot clash."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))


def _put_back(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with the columns and names of ``docs``."""
    return found.select(*_set_apart(docs).columns).toDF(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    machine = toxicity.train_on(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.scored(_set_apart(docs), machine)
    return _put_back(docs, scored.where(F.col("toxicity") < toxicity.TOXIC_FROM))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(settled(ids), 16), "doc_id", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(docs, similar.similar_documents(docs).where("doc_id <> component_id").select("doc_id"))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(
        docs, decontaminate.leaked_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    )


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = masked(secret_scan.find_secrets(_set_apart(docs)))
    if "n_chars" in docs.columns:
        name = f"column_{docs.columns.index('n_chars')}"
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn(name, F.when(F.size("spans") > 0, length).otherwise(F.col(name)))
    return _put_back(docs, found)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encoded(docs, pieces.model_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark leaks", without_leaks),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is stored in the session's shared folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
