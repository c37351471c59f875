"""Dated lake snapshots, table writers and storage inventory.

Every export is an ``export_date=YYYY-MM-DD`` folder of one folder per table. A same-day rerun
replaces that day's folder, while other days stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scratch_path, use_utc
from millrace.sources.tables import table_path

EXPORTER_VERSION = "1.0.0"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a ``column=value`` partition folder level, from a directory listing.

    Only folder names are listed (one per partition), never the data.
    """
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return sorted(values)


def input_version(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """A text that changes whenever one of ``tables`` is written.

    Stores derived from the tables are kept under it, so a changed input gets stores of its own. A
    table's folder is known by the marker that each write renews, whatever its number of files; only
    the files of a folder without a marker are looked at one by one.
    """
    return "\n".join([data_dir, *(table_version(spark, table_path(data_dir, t)) for t in tables)])


def table_version(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return f"{path} missing"
    described = lambda s: f"{s.getPath()} {s.getLen()} {s.getModificationTime()}"
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return described(status)
    markers = [_jvm_path(spark, f"{path}/{name}")[1] for name in (WRITTEN, COMMITTED)]
    found = [described(fs.getFileStatus(m)) for m in markers if fs.exists(m)]
    if found:
        # Object stores keep no change time of folders; elsewhere it also tells of files put there by hand.
        if fs.getUri().getScheme() in ("file", "hdfs"):
            found.append(described(status))
        return "\n".join(found)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        found.append(described(files.next()))
    return "\n".join(sorted(found))


# Readers take only versions that hold this file; Spark's own marker is missing from some writes.
COMMITTED = "_COMMITTED"
# Spark's own marker of a finished write.
WRITTEN = "_SUCCESS"


def commit(spark: SparkSession, path: str, marker: str = COMMITTED) -> None:
    """Mark a version folder as completely written."""
    fs, hpath = _jvm_path(spark, f"{path}/{marker}")
    fs.create(hpath, True).close()


def committed_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Like ``partition_values``, without the folders that a stopped write has left."""
    return [v for v in partition_values(spark, path, column)
            if path_exists(spark, f"{path}/{column}={v}/{COMMITTED}")]


def write_partitions(df: DataFrame, path: str, partition_cols: str | list[str],
                     sort_within: list | None = None, compression: str = "snappy") -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Rows are clustered by partition value before the write (the ``rebalance`` hint: adaptive
    execution splits a value holding a large share of the rows over several writer tasks and
    merges small ones), so each partition gets few, similar-sized files; rows are optionally
    sorted within each file for min/max statistics on the sort keys.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    out = df.hint("rebalance", *cols)
    if sort_within:
        out = out.sortWithinPartitions(*cols, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(*cols).parquet(path))
    commit(df.sparkSession, path, WRITTEN)  # replacing single partitions leaves the table's marker as it was


def replace_partition(df: DataFrame, path: str, partition: dict[str, object]) -> None:
    """Write ``df`` as one partition, in place of what it held before even if ``df`` has no rows."""
    escape = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    write_table(df, "/".join([path, *(f"{name}={escape(str(value))}" for name, value in partition.items())]))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again, for work that several branches of a plan need."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Publish a fully rebuilt table: old partitions go, whatever the session's overwrite mode."""
    if partition_col:
        df = df.hint("rebalance", partition_col)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)


def snapshot_export(df: DataFrame, lake_root: str, table: str, export_date: str,
                    sort_cols: list | None = None) -> str:
    """Write ``df`` as the ``export_date`` snapshot of ``table`` under ``lake_root``.

    The day's folder is replaced even if ``df`` has no rows. ``sort_cols`` orders rows over all
    files (products are written newest first).
    """
    path = f"{lake_root.rstrip('/')}/{table}"
    write_table(df.orderBy(*sort_cols) if sort_cols else df, f"{path}/export_date={export_date}")
    return path


def lookback_export(df: DataFrame, lake_root: str, table: str, now_utc, days: int,
                    export_date: str, time_col: str = "time") -> str:
    """Export rows whose ``time_col`` lies within ``days`` before ``now_utc`` (inclusive)."""
    recent = df.filter(F.col(time_col) >= now_utc - F.expr(f"INTERVAL {int(days)} DAYS"))
    return snapshot_export(recent, lake_root, table, export_date)


def lake_scan(spark: SparkSession, table_path: str, schema: str,
              latest_only: bool = False) -> DataFrame:
    """Read a table's dated snapshots with a declared schema.

    One folder per table keeps other tables' files (such as invalid readings) out of the
    scan. ``latest_only`` keeps the newest export date, chosen from the folder listing, and
    prunes every other partition before any file is opened.
    """
    use_utc(spark)
    full_schema = f"{schema}, export_date date"
    reader = spark.read.schema(full_schema).option("basePath", table_path)
    if not latest_only:
        return reader.parquet(table_path)
    dates = partition_values(spark, table_path, "export_date")
    if not dates:
        raise FileNotFoundError(f"no snapshot under {table_path}")
    return reader.parquet(f"{table_path}/export_date={dates[-1]}")


def append_manifest(spark: SparkSession, lake_root: str, export_ts, source: str,
                    lake_path: str) -> None:
    """Append one manifest row: export time, source name, exporter version and lake path."""
    row = spark.range(1).select(
        export_ts.alias("export_timestamp"), F.lit(source).alias("source"),
        F.lit(EXPORTER_VERSION).alias("exporter_version"), F.lit(lake_path).alias("lake_path"))
    row.write.mode("append").parquet(f"{lake_root.rstrip('/')}/_manifest")


def table_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, data-file bytes and partition folders per stored table.

    Uses the scan's hidden ``_metadata`` column, so sizes come from the file listing the
    scan already has; each table contributes one aggregated row.
    """
    parts = []
    for name, path in tables.items():
        df = spark.read.parquet(path)
        meta = df.select(F.col("_metadata.file_path").alias("fp"),
                         F.col("_metadata.file_size").alias("fs"))
        per_file = meta.groupBy("fp").agg(F.count(F.lit(1)).alias("n"), F.first("fs").alias("fs"))
        folder = F.regexp_replace(F.regexp_extract("fp", r"^(.*)/[^/]+$", 1), "^file:", "")
        root = path.rstrip("/")
        if root.startswith("file:"):
            root = root[len("file:"):]
        # Folders below the table's own folder are its partitions.
        is_part = folder.startswith(root + "/")
        parts.append(per_file.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("fs"), F.lit(0)).cast("bigint").alias("size_bytes"),
            F.count_distinct(F.when(is_part, folder)).cast("bigint").alias("partition_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_extract(spark: SparkSession, url: str, table: str, split_col: str,
                 lower: int, upper: int, partitions: int,
                 properties: dict | None = None) -> DataFrame:
    """Read a relational table in ``partitions`` parallel range scans over ``split_col``."""
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish a model as a session view (``kind='view'``) or a fully rebuilt table.

    A view stores no rows and is planned anew on every read (staging models). A table (marts) is
    written aside as the next version under ``path`` and counts once it is complete, so readers keep
    the version before while it is written, and after a rebuild that stopped.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return read_model(spark, name)
    if kind != "table" or not path:
        raise ValueError("a table needs kind='table' and a path")
    versions = partition_values(spark, path, "v")
    target = f"{path}/v={int(versions[-1]) + 1 if versions else 1:05d}"
    write_table(df, target)
    commit(spark, target)
    return read_model(spark, name, path)


def read_model(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """A published model by its name: the newest complete version of a table, or a view of current rows."""
    if path:
        versions = committed_values(spark, path, "v")
        if not versions:
            raise FileNotFoundError(f"{name} has no complete version under {path}")
        spark.read.parquet(f"{path}/v={versions[-1]}").createOrReplaceTempView(name)
    else:
        spark.catalog.refreshTable(name)  # files that came or went since the view was made
    return spark.table(name)
