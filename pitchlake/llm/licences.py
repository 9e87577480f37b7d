"""Finding known licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
in whose copyright they state.  The canonical form drops all that, so one hash
join against the digests of known texts finds every copy.  A document is looked
up as a whole, by paragraph and by line, as a notice mostly stands on a line or
in a paragraph of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.licence_texts import known_licences
from pitchlake.llm.tables import stored

# Spellings that count as one, after case and punctuation are gone.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
             "acknowledgement": "acknowledgment", "favour": "favor", "https": "http", "v ?(?=[0-9])": "version "}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n©]*(?:copyright|\(c\)|©)(?![^\n]*\b(?:notice|holder)s?\b)[^\n]*$"


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, in lower case, as words parted by single spaces; line breaks stay."""
    text = F.regexp_replace(F.lower(F.regexp_replace(text, r"\r\n?", "\n")), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{other}" + ("" if other.endswith(")") else r"\b"), usual)
    return text


def _digest(words: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(words, r"[ \n]+", " ")), 256)


def find_licences(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, whole_text, notices) for every row of ``docs`` (doc_id, text).

    ``whole_text`` is the licence that the entire document is a copy of, else
    null; ``notices`` lists the licences of its paragraphs and lines by name.
    ``known`` holds (identifier, text) pairs.  Null and empty texts have none;
    rows that repeat a doc_id share what is found in any of them.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame(list(known_licences() if known is None else known), "licence string, text string")
    digests = (texts.select("licence", _digest(canonical(F.col("text"))).alias("digest"))
               .groupBy("digest").agg(F.min("licence").alias("licence")).where(F.col("digest") != F.sha2(F.lit(""), 256)))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = docs.select("doc_id", canonical(F.col("text")).alias("words"))
    parts = F.array_distinct(F.concat(F.split("words", "\n"), F.split("words", r"\n ?\n\s*")))
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("words").alias("part"))),
                     F.transform(parts, lambda p: F.struct(F.lit(False).alias("whole"), p.alias("part"))))
    # the table of known texts is a parameter of a few thousand rows
    hits = (words.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.whole", _digest(F.col("unit.part")).alias("digest"))
            .join(F.broadcast(digests), "digest"))
    found = stored(hits.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"),
                                              F.array_sort(F.collect_set("licence")).alias("notices")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "whole_text", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
