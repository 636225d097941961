"""The version history whatever the batches, and files with difficult text."""

import datetime as dt

from pyspark.sql import functions as F

from dosewise.jobs.history import merge_version_history, read_version_history, valid_at, versions_of
from dosewise.jobs.public_dataset import DATASET_SCHEMA, read_dataset, write_dataset
from dosewise.operators import current_records
from dosewise.sources import read_administrations
from tests.conftest import sf_dir, spark_rows


def test_batches_and_replays_give_the_same_history(spark, tmp_path):
    records = read_administrations(spark, sf_dir("sf0.001"))
    path = str(tmp_path / "history")
    middle = F.lit("2021-12-01").cast("timestamp_ntz")
    late, early = records.where(F.col("received_at") >= middle), records.where(F.col("received_at") < middle)
    for batch in (late, early, late):
        merge_version_history(batch, path)
    assert sorted(
        map(str, spark_rows(read_version_history(spark, path)))
    ) == sorted(map(str, spark_rows(versions_of(records))))


def test_history_gives_the_records_of_any_moment(spark):
    records = read_administrations(spark, sf_dir("sf0.001"))
    versions = versions_of(records).cache()
    for day in ("2021-03-01", "2022-01-15"):
        moment = F.lit(day).cast("timestamp_ntz")
        then = current_records(records.where(F.col("received_at") <= moment))
        assert sorted(map(str, spark_rows(valid_at(versions, moment)))) == sorted(map(str, spark_rows(then)))


def test_dataset_files_keep_difficult_text(spark, tmp_path):
    texts = ['a "quoted", name', " blanks around ", "line\nbreak", "back\\slash\\", None]
    rows = [(dt.date(2021, 1, 1), t, t, "20-29", *range(7), i, t) for i, t in enumerate(texts)]
    path = str(tmp_path / "files")
    for _ in range(2):
        write_dataset(spark.createDataFrame(rows, DATASET_SCHEMA), path)
    assert sorted(map(str, read_dataset(spark, path).collect())) == sorted(
        map(str, spark.createDataFrame(rows, DATASET_SCHEMA).collect())
    )
