"""Lake zones, catalog tables and file sinks.

A lake is a root folder on any Hadoop file system with one sub-folder per
zone (``raw``, ``transformed``, ...).  A published object is the Parquet
directory ``<root>/<zone>/<name>.parquet`` written by the executors in
parallel; nothing passes through the driver.

Every load of a warehouse table is a table of its own in a new folder.  The
name that readers use is a view over one of them, and pointing the view at the
new one is the last step of a load.  So readers see one whole load at any time,
a load that fails changes nothing, and a read that began earlier still finds its
files.  Earlier loads (``<name>_load_...``) stay until someone drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schema as S

# Load times are wall-clock timestamps without a zone; keep all six fraction digits.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def zone_path(root: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{name}.parquet"


def publish(df: DataFrame, root: str, zone: str, name: str, compression: str = "snappy") -> str:
    """Write ``df`` as ``<root>/<zone>/<name>.parquet``, replacing an object of that name."""
    path = zone_path(root, zone, name)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def read_object(spark: SparkSession, root: str, zone: str, name: str) -> DataFrame:
    return spark.read.parquet(zone_path(root, zone, name))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, qualified_name: str) -> None:
    if "." in qualified_name:
        db = qualified_name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def external_table(spark: SparkSession, name: str, location: str,
                   schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """(Re)define catalog table ``name`` over ``location`` without copying data.

    ``location`` may hold a glob such as ``<zone>/*.parquet``; objects added
    under it later become visible on the next scan (see ``scan_table``).
    """
    ensure_database(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    cols = ""
    if schema is not None:
        cols = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ")"
    loc = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_quote(name)} {cols} USING {fmt} OPTIONS (path '{loc}')")
    return spark.table(name)


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table by (qualified) name, refreshing its file listing first."""
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    return df.select(*columns) if columns else df


def read_source(spark: SparkSession, table: str | None = None, fmt: str | None = None,
                options: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """Read match rows from a catalog table by name or from any Spark data source.

    ``table`` wins when given (``scan_table``); otherwise ``fmt`` with
    ``options`` and an optional ``path`` go to ``spark.read.format(...)``, so
    warehouse connectors on the classpath plug in without code changes.
    """
    if table:
        return scan_table(spark, table)
    if not fmt:
        raise ValueError("give a catalog table name or a data source format")
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def replace_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the whole content of warehouse table ``name``, rows and schema; returns the table.

    The rows are written to a new folder below ``location`` first.  Only when they
    are complete does the name change over to them, in one step of the catalog.
    ``name`` must be free or come from an earlier load.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    load = f"load_{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).option("path", f"{location.rstrip('/')}/{load}").saveAsTable(f"{name}_{load}")
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {columns} FROM {_quote(f'{name}_{load}')}")
    return spark.table(name)


def replace_partitioned_table(df: DataFrame, name: str, location: str,
                              partition_by: Sequence[str] = (S.DATE,)) -> None:
    """``replace_table`` with a folder for each value of ``partition_by``.

    The rebalance hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one date holding many rows does not
    make one task write them all.
    """
    replace_table(df.hint("rebalance", *partition_by), name, location, partition_by)


def truncate_and_load(spark: SparkSession, source_path: str, name: str, location: str) -> DataFrame:
    """Load a Parquet object into table ``name``, replacing all earlier rows and the schema."""
    return replace_table(spark.read.parquet(source_path), name, location)


def partition_counts(spark: SparkSession, name: str, column: str = S.DATE) -> DataFrame:
    """Rows per partition value of a partitioned table."""
    return scan_table(spark, name).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line and no index column.

    Spaces around text are kept, NULL is an empty field, NaN is ``NaN`` and
    timestamps keep all six fraction digits.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", TIMESTAMP_TEXT)
       .option("timestampNTZFormat", TIMESTAMP_TEXT)
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_csv(spark: SparkSession, path: str, fields: Sequence[tuple[str, T.DataType]] = S.RECORD_FIELDS,
             ) -> DataFrame:
    """Read CSV written with a header, binding columns by header name and casting to ``fields``.

    Every cell is read as text first (a CSV schema binds by position), then
    each declared column is taken by name and cast; absent columns are NULL.
    """
    raw = (spark.read.option("header", True)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .csv(path))
    present = set(raw.columns)
    out = []
    for name, dtype in fields:
        c = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        if isinstance(dtype, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_TEXT))
        elif isinstance(dtype, T.TimestampType):
            c = F.to_timestamp(c, TIMESTAMP_TEXT)
        elif not isinstance(dtype, T.StringType):
            c = c.cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)


def scan_date_range(spark: SparkSession, name: str, start: str, end: str, column: str = S.DATE,
                    columns: Sequence[str] = S.RECORD_COLUMNS) -> DataFrame:
    """Rows of a date-partitioned table with ``start <= column <= end``.

    The bounds are literals on the partition column, so only the partitions
    inside the range are listed and read.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return scan_table(spark, name).where((F.col(column) >= lo) & (F.col(column) <= hi)).select(*columns)


def publish_split(df: DataFrame, root: str, zone: str, by: str, manifest: str = "objects.txt") -> list[str]:
    """Publish one object ``<root>/<zone>/<value>.parquet`` per value of column ``by``.

    One partitioned write produces all objects in parallel (no scan per
    value), from rows dealt out by ``by``, so that no task has to sort a whole
    input split or open a file for every value; each partition folder is then moved to its object name, and a
    text manifest listing every object in the zone is written beside them.  Objects keep
    the ``by`` column.  Returns the object names.
    """
    import posixpath
    from urllib.parse import unquote

    import pyarrow.fs as pafs

    key = "_object"
    staging = f"{root.rstrip('/')}/{zone}/_staging-{uuid.uuid4().hex[:12]}"
    df.withColumn(key, F.col(by).cast("string")).hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(staging)
    fs, base = pafs.FileSystem.from_uri(staging)
    zone_dir = posixpath.dirname(base)
    names = []
    for info in fs.get_file_info(pafs.FileSelector(base)):
        leaf = posixpath.basename(info.path)
        if info.type != pafs.FileType.Directory or not leaf.startswith(key + "="):
            continue
        value = unquote(leaf[len(key) + 1:])
        target = posixpath.join(zone_dir, f"{value}.parquet")
        if fs.get_file_info(target).type == pafs.FileType.NotFound:
            fs.move(info.path, target)
        else:
            spark = df.sparkSession
            spark.read.parquet(f"{staging}/{leaf}").write.mode("overwrite").parquet(
                f"{root.rstrip('/')}/{zone}/{value}.parquet")
        names.append(value)
    fs.delete_dir(base)
    present = sorted(posixpath.basename(i.path)[:-len(".parquet")]
                     for i in fs.get_file_info(pafs.FileSelector(zone_dir))
                     if i.type == pafs.FileType.Directory and i.path.endswith(".parquet"))
    with fs.open_output_stream(posixpath.join(zone_dir, manifest)) as out:
        out.write(("\n".join(present) + "\n").encode())
    return sorted(names)
