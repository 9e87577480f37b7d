"""The CSV field splitter agrees with Python's csv module on generated lines."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlake.sources import landing

# Made-up cell texts: plain words, commas, double quotes, spaces and empties.
CELLS = st.text(alphabet=st.sampled_from(list('ab ,"1.')), max_size=6)
LINES = st.lists(st.lists(CELLS, min_size=1, max_size=6), min_size=1, max_size=40)


def _write(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_matches_csv_module(spark, rows):
    texts = [_write(r) for r in rows]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: list(r.f) for r in df.select("i", landing.split_fields(F.col("text")).alias("f")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == next(csv.reader([t])), t
