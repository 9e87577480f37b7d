"""Row-preserving cleaning steps for match rows.

Each is a ``DataFrame -> DataFrame`` function for ``df.transform``.  Column
lists default to the match model and may be overridden; names absent from
the frame are ignored, so the steps fit files that lack some columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schema as S


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = S.DOTTED_HEADER_RENAMES) -> DataFrame:
    """Rename columns by a fixed map; names not present are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_time_and_odds(df: DataFrame, columns: Iterable[str] = S.TIME_AND_ODDS) -> DataFrame:
    """Drop kick-off time and the fifteen odds columns; absent names are ignored."""
    return df.drop(*columns)


def time_as_text(df: DataFrame, column: str = S.TIME) -> DataFrame:
    """Keep kick-off time as text, never as a clock or timestamp type."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.col(column).cast("string"))


def _fill(df: DataFrame, value: int, columns: Iterable[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType))
                           for c in present})


def fill_half_time_goals(df: DataFrame, columns: Iterable[str] = S.HALF_TIME_GOALS) -> DataFrame:
    """Missing half-time goals become 0; every other value is unchanged."""
    return _fill(df, 0, columns)


def fill_stat_sentinel(df: DataFrame, columns: Iterable[str] = S.STAT_COLUMNS,
                       sentinel: int = S.NOT_RECORDED) -> DataFrame:
    """Missing statistics (NULL, or NaN on floating columns) become the not-recorded sentinel."""
    columns = list(columns)
    floating = [c for c in columns if c in df.columns and df.schema[c].dataType.typeName() in ("double", "float")]
    known = df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floating}) if floating else df
    return _fill(known, sentinel, columns)


def mask_stat_sentinel(df: DataFrame, columns: Iterable[str] = S.STAT_COLUMNS,
                       sentinel: int = S.NOT_RECORDED) -> DataFrame:
    """Statistics equal to the sentinel (or NaN on floating columns) become NULL."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        v = F.col(c)
        keep = v != F.lit(sentinel)
        if df.schema[c].dataType.typeName() in ("double", "float"):
            keep = keep & ~F.isnan(v)
        out[c] = F.when(keep, v)
    return df.withColumns(out) if out else df
