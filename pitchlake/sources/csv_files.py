"""Reading real CSV files of any header layout, as numbered lines.

Files are read as text in one distributed scan, whatever their headers, so
large files are split and small ones share a task.  A first pass counts the
lines of every split; a line's number follows from the counts before its split.
The lines then go through the parser for landed files
(``pitchlake.sources.landing``), which binds columns by header name.

A field may not hold a line break.  Files and folders whose name begins with
``_`` or ``.`` are hidden, as everywhere in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.operators.joins import broadcast_if_small

CSV_NAMES = "*.csv"


def _resolved(spark: SparkSession, path: str) -> tuple[str, bool]:
    """``path`` as Spark names it in file listings, and whether it is a single file."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(target).toString(), system.getFileStatus(target).isFile()


def _below(root: str, path: Column) -> Column:
    return F.substring(path, F.lit(len(root) + 2), F.length(path))


def _literal(path: str) -> str:
    """``path`` for a reader that takes patterns."""
    return "".join(f"\\{c}" if c in "\\[]{}*?" else c for c in path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, path, modified_at, size) of every CSV file below ``folder``; no file is opened."""
    root, _ = _resolved(spark, folder)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", CSV_NAMES)
             .load(_literal(root)))
    return files.select(_below(root, F.col("path")).alias("file_name"), "path", F.col("modificationTime").alias("modified_at"),
                        F.col("length").alias("size"))


def read_lines(spark: SparkSession, folder: str, paths: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines (file_name, line_no, line) of CSV files below ``folder``, and the first line of each file.

    ``paths`` limits the scan to some of the files, named as in ``list_files``.
    Files not named ``*.csv`` are skipped, but if ``folder`` is itself a file of
    another name, ``ValueError`` is raised.  Empty files have no lines.
    """
    root, single = _resolved(spark, folder)
    if single and not root.endswith(".csv"):
        raise ValueError(f"not a CSV file name: {folder}")
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", CSV_NAMES)
    # the metadata column holds an encoded path, in which a plus sign is itself
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    text = reader.text([_literal(p) for p in paths] if paths else _literal(root)).select(
        F.col("value").alias("line"), path.alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"))  # counts on within a split

    first = F.min_by(F.when(F.col("split") == 0, F.col("line")), "at")
    splits = text.groupBy("path", "split").agg(F.min("at").alias("first_at"), F.count("*").alias("lines"), first.alias("first_line")).checkpoint()
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first_at")).alias("shift"))
    name = F.element_at(F.split("path", "/"), -1) if single else _below(root, F.col("path"))
    lines = text.join(broadcast_if_small(starts), ["path", "split"]).select(
        name.alias("file_name"), (F.col("at") + F.col("shift")).alias("line_no"), "line")
    first_lines = splits.where("split = 0").select(name.alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.col("first_line").alias("line"))
    return lines, first_lines
