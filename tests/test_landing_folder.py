"""Reading landing files from a folder, in batch and as a stream."""

import os
import tempfile

from sensorlake.plans import queries as q
from sensorlake.sources.landing import parse_landing, read_landing_folder, stream_landing_folder


def _write_folder(spark, data_root):
    """Copy a few landing files of the small tables into a new folder, one file each."""
    landing = q.read_input(spark, os.path.join(data_root, "sf0.001"), "landing_files").orderBy("file_name").limit(20)
    folder = tempfile.mkdtemp(prefix="landing-")
    rows = landing.collect()
    for i, r in enumerate(rows):
        ext = ".jsonl" if r.file_name.endswith(".jsonl") else ".json"
        with open(os.path.join(folder, f"file_{i:03d}{ext}"), "w", encoding="utf-8") as fh:
            fh.write(r.content)
    return folder, rows


def test_folder_parses_like_the_table(spark, data_root):
    folder, rows = _write_folder(spark, data_root)
    files = read_landing_folder(spark, folder)
    assert files.count() == len(rows)
    from_folder = sorted(
        (r.timestamp, r.sensor_id, r.value) for r in parse_landing(files).collect()
    )
    table = spark.createDataFrame(rows)
    from_table = sorted((r.timestamp, r.sensor_id, r.value) for r in parse_landing(table).collect())
    assert from_folder == from_table


def test_folder_stream_takes_each_file_once(spark, data_root):
    folder, rows = _write_folder(spark, data_root)
    scratch = tempfile.mkdtemp(prefix="stream-")
    ckpt, out = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "out")

    def run():
        query = (
            stream_landing_folder(spark, folder, max_files_per_trigger=7)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    run()
    first = spark.read.parquet(out).count()
    run()
    assert first == len(rows)
    assert spark.read.parquet(out).select("file_name").distinct().count() == len(rows)
    assert spark.read.parquet(out).count() == len(rows)
