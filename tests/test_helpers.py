"""Small helpers: checked broadcasts, store options, shared folders."""

from dosewise.operators import bounded_broadcast
from dosewise.sinks import CollectionStore
from dosewise.workspace import shared_path, source_key


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    probe = spark.range(100000).withColumnRenamed("id", "k")
    hinted = probe.join(bounded_broadcast(small, max_rows=100), "k")
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert bounded_broadcast(big, max_rows=100) is big


def test_mongodb_store_options_carry_the_collection():
    store = CollectionStore(format="mongodb", options={"database": "campaign", "connection.uri": "uri-from-caller"})
    assert store.writer_options("SupplierISTAT") == {
        "database": "campaign",
        "connection.uri": "uri-from-caller",
        "collection": "SupplierISTAT",
    }
    json_store = CollectionStore(root="/tmp/x")
    assert json_store.writer_options("A")["ignoreNullFields"] == "false"
    assert json_store.path("A") == "/tmp/x/A"


def test_shared_paths_are_stable_per_source(spark):
    assert source_key("/data/a") == source_key("/data/a/")
    assert source_key("/data/a") != source_key("/data/b")
    assert shared_path(spark, "tables", "t").endswith("dosewise/tables/t")


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from dosewise.__main__ import find_job, main
    from tests.conftest import sf_dir

    assert find_job("record_quality_flags").__module__ == "dosewise.jobs.cleaning"
    out = str(tmp_path / "zone")
    main(["zone_avg_males", sf_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["geo_region", "avg_males"]


def test_most_frequent_breaks_ties_to_the_smallest_value_with_null_last(spark):
    from dosewise.operators import most_frequent

    # Made-up (group, value) rows: group a ties 'y' and 'x'; group b ties NULL and 'z'; group c is only NULL.
    rows = [("a", "y"), ("a", "x"), ("a", "y"), ("a", "x"), ("b", None), ("b", "z"), ("c", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: (r.v, r.rows) for r in most_frequent(df, ["g"], "v").collect()}
    assert got == {"a": ("x", 2), "b": ("z", 1), "c": (None, 2)}
