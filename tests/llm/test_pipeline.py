"""The whole pipeline over small tables with odd rows and clashing column names."""

from __future__ import annotations

import os

import pytest

from tests.conftest import sf_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose documents have columns named like those of the operators, and odd texts."""
    source, target = sf_dir("sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    for table in ("labels", "benchmark"):
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).write.parquet(f"{target}/{table}.parquet")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).select("doc_id", "text")
    secret = "x password = aaaabbbbcccc1 y"  # made-up credential
    odd = spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, secret), (-3, secret), (-4, "long text " * 20_000)], "doc_id long, text string"
    )
    docs = docs.union(odd).selectExpr("*", "'r' as rules", "'s' as spans", "0.5 as toxicity", "1 as `row`", "'c' as class_id")
    docs.write.parquet(f"{target}/documents.parquet")
    return target


def test_all_columns_pass_through(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "rules", "spans", "toxicity", "row", "class_id", "token_ids"} == set(rows.columns)
    found = {r.doc_id: r for r in rows.where("doc_id < 0").collect()}
    assert {-1, -2, -3, -4} == set(found)
    assert found[-3].text == "x [assign] y"
    assert all((r.rules, r.spans, float(r.toxicity), r.row, r.class_id) == ("r", "s", 0.5, 1, "c") for r in found.values())


def test_empty_documents(spark, folder, tmp_path):
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    empty = spark.createDataFrame([], "doc_id long, text string, n_chars int")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
