"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from pitchlake.session import run_folder


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, documents_of, prose, stage):
    a, b, c, d = (" ".join(prose(k, 60)) for k in range(4))
    # a row loaded twice, copies without a doc_id, and a doc_id with a copy and a text of its own
    rows = [(1, a), (1, a), (None, b), (None, b), (2, a), (2, c), (3, d), (4, d), (4, d)]
    kept = stage(spark, documents_of(rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(x.text for x in kept.collect()) == sorted([a, b, c, d])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_texts_with_ids_of_their_own_are_not_stored_again(spark, documents_of, stage):
    r = random.Random(8)
    texts = [" ".join(r.randbytes(3000).hex() for _ in range(8)) for _ in range(40)]  # long invented words
    docs = documents_of([(k, text) for k, text in enumerate(texts + texts[:2])])

    def stored_bytes() -> int:
        return sum(p.stat().st_size for p in Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("*") if p.is_file())

    before = stored_bytes()
    assert stage(spark, docs, "").count() == len(texts)
    assert stored_bytes() - before < sum(map(len, texts)) / 2


LETTERS = {"en": "abcdefgh", "de": "stuvwxyz"}


def invented(k: int, lang: str, words: int = 40) -> str:
    """Words of a made-up language that uses only its own letters."""
    return " ".join("".join(LETTERS[lang][(k * 7 + i * i + j * (i + k)) % 8] for j in range(3 + (i + k) % 4)) for i in range(words))


@pytest.fixture
def documents(spark):
    rows = [(i, invented(i, lang), lang, f"s{i % 3}", i) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(200, None, "en", "s0", 0), (201, "12 34 !", "de", None, 0), (None, invented(3, "de"), "de", "s1", 0), (202, invented(5, "de") + " sst", "de", "s1", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int")


def test_stages_keep_columns_and_clean_documents(spark, documents):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, documents, "")
        assert found.columns == documents.columns
    kept = corpus_pipeline.identify_languages(spark, documents, "")
    assert {r.doc_id for r in documents.collect()} - {r.doc_id for r in kept.collect()} == {200, 201}
    mixed = corpus_pipeline.mix(spark, documents, "")
    assert {r.text for r in mixed.collect()} <= {r.text for r in documents.collect()}


def test_run_packs_one_of_each_text(spark, documents):
    folder = run_folder(spark, "test-pipeline")
    documents.write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r.doc_id for r in found} <= {r.doc_id for r in documents.collect()} - {200, 201}
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)


def test_no_documents(spark, documents):
    folder = run_folder(spark, "test-pipeline-empty")
    documents.where("false").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
