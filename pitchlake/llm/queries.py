"""The corpus jobs over a folder of tables: each is a function (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (chat, exact_dedup, filter_audit, fingerprints, html_extraction, language_id, licences, lm_scoring, mixing,
                           ngram_join, packing, quality_rules)
from pitchlake.llm.tables import documents, table


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return html_extraction.extract_pages(table(spark, folder, "pages"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like all documents."""
    good = table(spark, folder, "labels").where("quality = 1 and (toxic is null or toxic = 0)")
    return lm_scoring.score_documents(documents(spark, folder), good.select("doc_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return ngram_join.near_duplicates(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with their likeness."""
    return fingerprints.fingerprint_documents(documents(spark, folder))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training texts, without snapshots that a longer log continues."""
    return chat.render_conversations(table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its language as predicted from its text; a quarter is held out from training."""
    docs = documents(spark, folder)
    out = language_id.held_out(F.col("doc_id"))
    found = language_id.identify_languages(docs, language_id.train(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document, with sources weighing 3, 1, 2 in turn."""
    return mixing.mix_sources(documents(spark, folder))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.find_licences(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of all those with its text."""
    docs = documents(spark, folder)
    return exact_dedup.exact_duplicates(docs, exact_dedup.arrival_halves(docs))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order."""
    return filter_audit.audit_filters(filter_audit.document_failures(documents(spark, folder), table(spark, folder, "labels")))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its rule statistics and whether it is kept."""
    return quality_rules.judge_documents(documents(spark, folder), table(spark, folder, "labels"))
