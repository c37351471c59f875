"""Lake export, storage inventory and range-split extraction."""

from __future__ import annotations

from millrace.plans import lake as LP
from millrace.sources.tables import read_table
from oracle import assert_same


def test_export_matches_sql(spark, small_dir):
    assert_same(LP.lake_export_run(spark, small_dir), LP.LAKE_EXPORT_RUN_SQL, small_dir)


def test_same_day_rerun_replaces(spark, small_dir, tmp_path):
    root = str(tmp_path / "lake")
    first = {r.table_name: r.rows for r in LP.export_run(spark, small_dir, root).collect()}
    again = {r.table_name: r.rows for r in LP.export_run(spark, small_dir, root).collect()}
    assert first == again
    manifest = spark.read.parquet(f"{root}/_manifest")
    assert manifest.count() == 2
    assert set(manifest.columns) == {"export_timestamp", "source", "exporter_version", "lake_path"}


def test_extract_keeps_every_row_in_id_ranges(spark, small_dir):
    out = LP.relational_table_extract(spark, small_dir)
    assert out.count() == read_table(spark, small_dir, "raw_products").count()
    ranges = out.groupBy("slice").agg({"id": "min"}).count()
    assert ranges > 1
