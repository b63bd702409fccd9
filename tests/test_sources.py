import os

from pyspark.sql import functions as F

from marketlens.plans import web
from marketlens.sources.tables import read_table, scan_shards, table_path
from tests.compare import TABLES, rows_equal


def test_tables_stored_as_folders_partitioned_by_shard(spark, sf001, tmp_path):
    root = str(tmp_path)
    for t in TABLES:
        df = spark.read.parquet(os.path.join(sf001, f"{t}.parquet"))
        w = df.write
        if t == "web_events":
            w = w.partitionBy("table_suffix")
        w.parquet(os.path.join(root, t))
    assert table_path(spark, root, "web_events") == os.path.join(root, "web_events")
    remote = read_table(spark, f"file://{root}", "web_events")
    assert remote.count() == read_table(spark, sf001, "web_events").count()
    ok, msg = rows_equal(web.web_channel_funnel(spark, root).collect(),
                         web.web_channel_funnel(spark, sf001).collect())
    assert ok, msg
    events = scan_shards(read_table(spark, root, "web_events"), "20210105", "20210107")
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "table_suffix" in plan.split("PartitionFilters")[1][:300]
    suffixes = {r[0] for r in events.select("table_suffix").distinct().collect()}
    assert suffixes == {"20210105", "20210106", "20210107"}


def test_declared_schema_keeps_suffix_as_text(spark, sf001):
    ev = read_table(spark, sf001, "web_events")
    assert dict(ev.dtypes)["table_suffix"] == "string"
    assert ev.where(F.col("table_suffix") == "20210105").count() > 0
