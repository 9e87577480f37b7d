"""From raw documents to packed training sequences.

Documents pass five stages: language identification, exact and near
deduplication, mixing of sources, and packing.  Each stage is a function
(spark, docs, folder) -> DataFrame over what the stage before it kept; ``run``
writes every result as Parquet to the session's shared work folder and reads it
back, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import exact_dedup, language_id, mixing, ngram_join, packing
from pitchlake.llm.tables import documents, keys_for_join, stored
from pitchlake.session import run_folder

# A document is rejected if no language holds this share of its bytes' probabilities.
LEAST_SCORE = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column that tells the rows apart: their doc_ids, or new numbers if doc_ids repeat or are null.

    Only new numbers need a stored copy of all texts, since a second reading of
    ``docs`` could number the rows otherwise.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    number = F.col("doc_id").try_cast("long")
    if docs.groupBy(number.alias("number")).count().where("number is null or count > 1").isEmpty():
        return docs.withColumn(name, number)
    return stored(docs.withColumn(name, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """Numbered ``docs`` with the numbers as doc_ids."""
    return docs.withColumn("doc_id", F.col(docs.columns[-1]))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows that ``dropped`` has as doc_ids, and without the numbers."""
    number = docs.columns[-1]
    rows = stored(dropped.select(F.col("doc_id").alias(number)))
    return docs.join(keys_for_join(rows), number, "left_anti").select(*docs.columns[:-1])


def _one_of_each(docs: DataFrame, groups: DataFrame, group: str, pick: Callable[[str, str], Column]) -> DataFrame:
    """Numbered ``docs`` with the row of each group that ``pick`` takes by their stored order, and without the numbers."""
    groups = stored(groups.select("doc_id", group))
    order = docs.select(F.col(docs.columns[-1]).alias("doc_id"), F.monotonically_increasing_id().alias("at"))
    stays = groups.join(order, "doc_id").groupBy(group).agg(pick("doc_id", "at").alias("doc_id")).select("doc_id")
    return _without(docs, groups.select("doc_id").join(stays, "doc_id", "left_anti"))


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that their labels teach; those without letters or a clear language go."""
    network = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    docs = _numbered(docs)
    found = language_id.identify_languages(_by_row(docs), network)
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_SCORE)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The last row of each text."""
    docs = _numbered(docs)
    rows = _by_row(docs)
    return _one_of_each(docs, exact_dedup.exact_duplicates(rows, exact_dedup.arrival_halves(rows)), "keep_id", F.max_by)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near duplicates."""
    docs = _numbered(docs)
    return _one_of_each(docs, ngram_join.near_duplicates(_by_row(docs)), "component_id", F.min_by)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs, root = documents(spark, folder), run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
