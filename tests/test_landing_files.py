"""Raw landing objects on disk; the objects are made up for this test."""

import os

from pyspark.sql import functions as F

from playpulse.sources import landing


def _write(root, rel, text, mode="w"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


def test_scan_landing_objects_matches_kept_lines(spark, scratch_dir):
    root = os.path.join(scratch_dir, "raw-events")
    _write(root, "2024/01/01/a.json", ' {"e": 1}\r\n\t\n{"e": 2}  \n\n')
    _write(root, "2024/01/02/b.json", '{"e": 3}\n   \n{"e": "caf\u00e9 \u2028x"}')
    _write(root, "2024/01/02/c.txt", '{"e": 99}\n')
    _write(root, "2024/01/03/d.JSON", '{"e": 98}\n')
    _write(root, "empty.json", "")
    objects = landing.scan_landing_objects(spark, root)
    # Spark's file listing skips empty files, so the empty object is not seen at all.
    assert sorted(r.object_key for r in objects.collect()) == [
        "2024/01/01/a.json", "2024/01/02/b.json", "2024/01/02/c.txt", "2024/01/03/d.JSON"]
    assert set(r.bucket for r in objects.collect()) == {"raw-events"}
    lines = sorted((r.object_key, r.line_no, r.line) for r in landing.scan_json_lines(spark, root).collect())
    assert lines == [("2024/01/01/a.json", 0, '{"e": 1}\r'), ("2024/01/01/a.json", 2, '{"e": 2}'),
                     ("2024/01/02/b.json", 0, '{"e": 3}'), ("2024/01/02/b.json", 2, '{"e": "caf\u00e9 \u2028x"}')]
    stats = landing.compaction_stats(objects).first()
    assert (stats.source_files, stats.records) == (4, 4)
    assert stats.output_bytes <= stats.source_bytes


def test_compaction_keeps_buckets_without_lines(spark, scratch_dir):
    rows = [("raw-users", "u.json", None, '{"user_id": "a"}\n'), ("raw-activities", "x.json", None, "\n \t\n")]
    objs = spark.createDataFrame(rows, "bucket string, object_key string, last_modified timestamp, body string")
    dest = os.path.join(scratch_dir, "bronze")
    first = landing.compact_landing_objects(objs, dest, os.path.join(scratch_dir, "mirror"))
    assert [tuple(r) for r in first.collect()] == [("raw-users", '{"user_id": "a"}')]
    earlier = spark.createDataFrame([("raw-activities", "y.json", None, '{"activity_id": "k"}')], objs.schema)
    landing.compact_landing_objects(earlier, dest)
    again = landing.compact_landing_objects(objs, dest)
    assert sorted(tuple(r) for r in again.collect()) == [("raw-activities", '{"activity_id": "k"}'),
                                                          ("raw-users", '{"user_id": "a"}')]
    mirror = landing.read_bronze(spark, os.path.join(scratch_dir, "mirror"))
    assert [tuple(r) for r in mirror.collect()] == [("raw-users", '{"user_id": "a"}')]
    assert landing.compaction_stats(objs).where(F.col("bucket") == "raw-activities").first().output_bytes == 0


def test_large_objects_are_split_over_tasks_and_keep_their_line_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in box")
    os.makedirs(os.path.join(folder, "a+b c%20"))
    bodies = {"a+b c%20/long.json": "\n \n\t {\"n\": 0}\r\n" + "".join(f"{{\"n\": {i}}}\n" + "\n" * (i % 3) for i in range(400)) + "  {\"é\": 1} \x1c\n \n",
              "one.json": " {} ", "blank.json": " \n\n", "notes.txt": "{}"}
    for key, body in bodies.items():
        with open(os.path.join(folder, key), "w", encoding="utf-8", newline="") as out:
            out.write(body)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200")
    try:
        found = landing.scan_json_lines(spark, folder)
        tasks = found.where("object_key LIKE '%long.json'").select(F.spark_partition_id()).distinct().count()
        rows = sorted(tuple(r) for r in found.collect())
    finally:
        spark.conf.set(setting, before)
    whole = landing.kept_lines(landing.scan_landing_objects(spark, folder)).select("object_key", "line_no", "line")
    assert rows == sorted(tuple(r) for r in whole.collect())
    assert len(rows) == 403 and tasks > 5
