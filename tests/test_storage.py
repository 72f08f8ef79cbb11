"""Writing partitioned tables."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playpulse.plans.dated_table import DatedTable
from playpulse.plans.ingest import store_parsed
from playpulse.plans.storage import write_partitioned

KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_tasks_write_partitions_without_sorting_all_their_rows(spark, scratch_dir, monkeypatch):
    write, held, before = DataFrameWriter.parquet, [], spark.conf.get(KEY, None)

    def noted(writer, path, *args, **kwargs):
        if not path.endswith("/log"):
            held.append(int(spark.conf.get(KEY)))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # More dates than a task keeps open.
    rows = spark.range(400).select("id", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 200).cast("int")).alias("date"))
    write_partitioned(rows, f"{scratch_dir}/plain")
    table = DatedTable(spark, f"{scratch_dir}/dated", rows.schema)
    table.replace(rows)
    stored, good, _ = store_parsed(rows.withColumn("reason", F.when(F.col("id") < 3, "bad")), f"{scratch_dir}/parsed")
    assert len(held) == 3 and min(held) > 1 and spark.conf.get(KEY, None) == before
    for found in (spark.read.parquet(f"{scratch_dir}/plain"), table.read()):
        assert sorted(map(tuple, found.select("id", "date").collect())) == sorted(map(tuple, rows.collect()))
    assert (stored.count(), good.count()) == (400, 397)
