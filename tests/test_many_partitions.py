"""Work for tables of many partitions: what is read, listed and marked only as often as needed."""

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import layers
from sensorlake.sources.partitions import CHANGES, TOUCHED, children, table_folder
from sensorlake.sources.tables import fresh_lakehouse, partitioned_create, partitioned_replace


@pytest.fixture
def lake(spark):
    lake = fresh_lakehouse(spark, "many")
    lake.create_layers(spark)
    return lake


def _rows(spark, partitions):
    return spark.range(partitions).select("id", (F.col("id") * 3).cast("int").alias("sensor_id"))


def test_creating_a_table_takes_no_more_jobs_with_more_partitions(spark, lake):
    jobs = {}
    for partitions in (2, 40):
        spark.sparkContext.setJobGroup(f"{lake.env}-{partitions}", "create")
        out = partitioned_create(_rows(spark, partitions), lake.table("silver", f"t{partitions}"), "sensor_id")
        jobs[partitions] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{lake.env}-{partitions}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(r.sensor_id for r in out.collect()) == [3 * k for k in range(partitions)]
    assert jobs[2] == jobs[40] > 0


def test_creating_a_clustered_table_computes_its_rows_once(spark, lake):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = _rows(spark, 12).mapInArrow(seen, "id long, sensor_id int")
    assert partitioned_create(rows, lake.gold, "sensor_id", cluster_by="id").count() == 12
    assert computed.value == 12


def test_replacing_a_table_marks_only_emptied_partitions(spark, lake):
    partitioned_create(_rows(spark, 4).unionByName(_rows(spark, 1).withColumn("sensor_id", F.lit(None).cast("int"))), lake.silver, "sensor_id")
    out = partitioned_replace(_rows(spark, 3), lake.silver, "sensor_id")
    assert sorted(r.sensor_id for r in out.collect()) == [0, 3, 6]
    changes = f"{table_folder(spark, lake.silver)}/{CHANGES}"
    (change,) = children(spark, changes)
    marks = [name for name in children(spark, f"{changes}/{change}/{TOUCHED}") if "=" in name]
    assert marks == ["sensor_id=9", "sensor_id=__HIVE_DEFAULT_PARTITION__"]


def test_partitions_are_listed_by_few_tasks(spark, lake):
    out = partitioned_create(_rows(spark, 100), lake.silver, "sensor_id")
    spark.sparkContext.setJobGroup(lake.env, "read")
    assert out.count() == 100
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(lake.env) for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) < 100


def test_file_names_are_not_shuffled_with_the_readings(spark):
    text = "f string, t string, s string, v string"
    raw = spark.createDataFrame([("a", "2024-05-01 10:00:00", "1", "2")], text).toDF("file_name", "timestamp", "sensor_id", "value")
    dealt = layers._dealt_readings(raw.withColumn("arrived_at", F.timestamp_seconds(F.lit(0))))
    assert sorted(dealt.columns) == ["arrived_at", "sensor_id", "timestamp", "value"]
