"""Parsing landed CSV files held as lines.

Landed files arrive as rows ``(file_name, landed_at, line_no, line)``.  The
parse is expressed with built-in functions, so it runs in the JVM:

* a trailing carriage return and a leading byte-order mark are removed;
* a line is split on commas outside double quotes, and quoted fields lose
  their quotes (a doubled quote inside stands for one quote);
* line 1 is the header, joined back to the data lines of its file by name.

The header side has one row per file.  It is broadcast after a row-count
check (``broadcast_if_small``), so the lines are never shuffled for the
join; beyond the bound the join falls back to a shuffle join in which
adaptive execution splits a very large file over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schema as S
from pitchlake.operators.joins import broadcast_if_small
from pitchlake.operators.partitioning import spread_over_cores

# A comma followed by an even number of double quotes up to the end of the line.
OUTSIDE_QUOTES_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BYTE_ORDER_MARK = "\ufeff"


def is_csv_name(name: str | Column = "file_name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(".csv")


def clean_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without trailing carriage returns or, on line 1, a byte-order mark."""
    text = F.regexp_replace("line", "\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)
    return lines.withColumn("text", text)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undo doubled inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """Fields of one CSV line; lines without quotes take the plain (code-generated) split."""
    quoted = F.transform(F.split(text, OUTSIDE_QUOTES_COMMA, -1), unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def rename_header(names: Column, mapping: dict[str, str] = S.DOTTED_HEADER_RENAMES) -> Column:
    """Apply the fixed dotted-name map to an array of header names."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.transform(names, lambda n: F.coalesce(F.element_at(m, n), n))


def null_token(cell: Column, tokens: Sequence[str] = S.NULL_TOKENS) -> Column:
    """NULL for the cell texts that mean missing, else the cell."""
    return F.when(~cell.isin(*tokens), cell)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names as written and as renamed."""
    head = clean_text(lines.where(F.col("line_no") == 1))
    names = split_fields(F.col("text"))
    return head.select("file_name", names.alias("names"), rename_header(names).alias("renamed"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines (line 2 on) with their fields, joined to their file's header."""
    body = clean_text(spread_over_cores(lines.where(F.col("line_no") > 1))).where(F.col("text") != "")
    body = body.select("file_name", "line_no", "line", split_fields(F.col("text")).alias("fields"))
    return body.join(broadcast_if_small(headers(lines)), "file_name")


def cells(lines: DataFrame) -> DataFrame:
    """One text cell per header column and data line of ``.csv`` files, before typing.

    Missing trailing fields and null tokens give NULL; fields beyond the
    header are ignored.
    """
    csv = data_lines(lines.where(is_csv_name()))
    out = csv.select("file_name", "line_no", "fields", F.posexplode("names").alias("pos", "column"))
    value = F.try_element_at(F.col("fields"), F.col("pos") + 1)
    return out.select("file_name", "line_no", "column", (F.col("pos") + 1).cast("int").alias("position"),
                      null_token(value).alias("value"))


# Whole numbers of up to ten digits after leading zeros, optionally written with a zero fraction.
WHOLE_NUMBER = r"^\s*[+-]?0*[0-9]{1,10}(\.0+)?\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _as_count(cell: Column) -> Column:
    """Int value of a count cell: '3' and '3.0' are 3; '3.7', 'abc' or what no int holds are NULL.

    The text is checked with a pattern before the cast, so malformed cells
    never take the cast's slow failure path.
    """
    return F.when(cell.rlike(WHOLE_NUMBER), F.regexp_replace(cell, r"\.0+\s*$", "").cast("bigint")).try_cast("int")


def _as_date(cell: Column) -> Column:
    """Dates written YYYY-MM-DD or DD/MM/YYYY; anything else is NULL."""
    return (F.when(cell.rlike(ISO_DATE), F.try_to_date(cell, "yyyy-MM-dd"))
             .when(cell.rlike(DAY_FIRST_DATE), F.try_to_date(cell, "dd/MM/yyyy")))


OUTPUT_COLUMNS = ("file_name", "line_no") + S.MATCH_COLUMNS + S.EXTRA_TEXT_COLUMNS


def _position_column(name: str) -> str:
    return f"pos_{name}"


def _typed(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return _as_count(cell)
    if isinstance(dtype, T.DateType):
        return _as_date(cell)
    return cell.try_cast("double") if isinstance(dtype, T.DoubleType) else cell


def typed_lines(lines: DataFrame, first_lines: DataFrame | None = None,
                must_fit: Sequence[type[T.DataType]] = (T.IntegerType,)) -> DataFrame:
    """Typed match columns of every data line of ``.csv`` files, with a quarantine reason.

    Each target column's field position is resolved once per file on its
    header row, so typing a line is a constant-time array lookup per cell.
    ``reason`` is NULL for an accepted line, ``field_count`` for a line whose
    number of fields differs from the header, and ``bad_count:<columns>`` for
    a count cell that is fractional or not a number.  With more types in
    ``must_fit``, other cells that their column can't hold have the reason
    ``bad_value:<columns>``; else they are NULL.  ``first_lines`` (rows of ``lines``
    with line_no 1) saves a search for the headers.
    """
    fields = [*S.MATCH_FIELDS, *((name, T.StringType()) for name in S.EXTRA_TEXT_COLUMNS)]
    csv_lines = lines.where(is_csv_name())
    head = headers((lines if first_lines is None else first_lines).where(is_csv_name())).select(
        "file_name", F.size("renamed").alias("width"),
        *[F.array_position("renamed", F.lit(n)).cast("int").alias(_position_column(n)) for n, _ in fields])
    body = spread_over_cores(csv_lines.where(F.col("line_no") > 1))
    body = clean_text(body).where(F.col("text") != "")
    body = body.select("file_name", "line_no", "line", split_fields(F.col("text")).alias("fields"))
    csv = body.join(broadcast_if_small(head), "file_name")
    width_ok = F.size("fields") == F.col("width")

    # Cells are taken out in one step and typed in the next, which keeps each small enough for generated code.
    def cell(name: str) -> Column:
        pos = F.col(_position_column(name))
        return null_token(F.when(F.col("whole") & (pos > 0), F.element_at(F.col("fields"), pos)))

    positions = [_position_column(n) for n, _ in fields]
    cells = csv.select("file_name", "line_no", "line", "fields", width_ok.alias("whole"), *positions).select(
        "file_name", "line_no", "line", "whole", *[cell(n).alias(f"cell_{n}") for n, _ in fields])
    typed = cells.select("file_name", "line_no", "line", "whole", *[_typed(F.col(f"cell_{n}"), t).alias(n) for n, t in fields],
                         *[F.col(f"cell_{n}").isNotNull().alias(f"cell_{n}") for n, t in fields if isinstance(t, tuple(must_fit))])

    def unfit(counts: bool) -> Column:
        """The names of columns whose cell has a text but no value; concat_ws skips NULLs."""
        return F.concat_ws(",", *[F.when(F.col(f"cell_{n}") & F.col(n).isNull(), F.lit(n)) for n, t in fields
                                  if isinstance(t, tuple(must_fit)) and isinstance(t, T.IntegerType) == counts])

    reason = (F.when(~F.col("whole"), F.lit("field_count"))
               .when(unfit(True) != "", F.concat(F.lit("bad_count:"), unfit(True)))
               .when(unfit(False) != "", F.concat(F.lit("bad_value:"), unfit(False))))
    return typed.select("file_name", "line_no", "line", *[n for n, _ in fields], reason.alias("reason"))


def accepted_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def quarantined_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files refused whole because their name does not end in ``.csv``."""
    return (lines.where(~is_csv_name()).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
            .withColumn("reason", F.lit("not_csv_name")))


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: position, name as written and as renamed."""
    h = headers(lines)
    return h.select("file_name", F.posexplode(F.arrays_zip("names", "renamed")).alias("pos", "f")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.names").alias("header"), F.col("f.renamed").alias("renamed"))


def schema_drift(lines: DataFrame, known: Sequence[str] = S.MATCH_COLUMNS) -> DataFrame:
    """Per ``.csv`` file: known columns it lacks, unknown ones it adds, and whether order differs."""
    h = headers(lines.where(is_csv_name()))
    known_arr = F.array(*[F.lit(c) for c in known])
    present = F.filter("renamed", lambda n: F.array_contains(known_arr, n))
    order = F.transform(present, lambda n: F.array_position(known_arr, n))
    return h.select(
        "file_name",
        F.array_sort(F.array_except(known_arr, F.col("renamed"))).alias("missing_columns"),
        F.array_sort(F.filter("renamed", lambda n: ~F.array_contains(known_arr, n))).alias("extra_columns"),
        (F.array_sort(order) != order).alias("reordered"),
    )


def file_manifest(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per landed file: accepted or rejected, header width and line accounting."""
    text = clean_text(lines)
    per_file = text.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("text") == "")).alias("blank"),
    )
    h = headers(lines).select(
        "file_name", F.size("names").cast("int").alias("header_columns"),
        F.exists("names", lambda n: n.contains(".")).alias("dotted_header"))
    outcome = typed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    out = per_file.join(h, "file_name", "left").join(outcome, "file_name", "left")
    return out.select(
        "file_name", "landed_at", is_csv_name().alias("accepted"), "n_lines", "header_columns",
        "dotted_header",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        "blank")
