from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchlake.llm import packing
from pitchlake.llm.packing import WordEncoder, pack_documents, packing_plan
from pitchlake.llm.tables import small_text_batches

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})


def test_encoder_gives_the_tokenizers_ids(data_root):
    import duckdb

    texts = [t for (t,) in duckdb.sql(f"select text from '{data_root}/sf0.001/documents.parquet' where text is not null").fetchall()]
    texts += ["", " ", "\n\n a\tb c", "It's they'RE 12.5% naïve Ünïcode Straße ÿ×÷ª", "é ́ Σίσυφος ΟΔΟΣ İ", "<|endoftext|> a<|startoftext|>b", "漢字かな👩‍👩‍👧 \x00\x01\x7f\x85", "don''t 's'd"]
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    assert encoder.encode(texts) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_known_words_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_BYTES", 10_000)
    known = packing._Known(str.encode)
    assert all(known[str(k)] == str(k).encode() for k in range(1000)) and known["x" * 500] == b"x" * 500
    assert 0 < len(known) < 50 and "x" * 500 not in known


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_document_without_gaps(seed):
    r = random.Random(seed)
    sizes = [min(64, max(1, int(r.lognormvariate(2.5, 1)))) for _ in range(3000)]
    counts = {s: sizes.count(s) for s in set(sizes)}
    placed, sequences = defaultdict(int), defaultdict(dict)
    for size, low, high, first, offset in packing_plan(counts, 64):
        assert low == placed[size]
        placed[size] = high
        for k in range(high - low):
            assert offset not in sequences[first + k]
            sequences[first + k][offset] = size
    assert placed == counts
    for places in sequences.values():
        at = 0
        for offset in sorted(places):
            assert offset == at
            at += places[offset]
        assert at <= 64
    assert len(sequences) <= -(-sum(sizes) // 64) + 1


def test_pieces_round_trip(spark, documents_of):
    rows = [(1, "The cat"), (2, None), (3, ""), (4, "word " * 100), (5, "The cat"), (5, "The cat")]
    found = pack_documents(documents_of(rows), PATH, length=16).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for doc in {r[0] for r in rows}:
        ids = tokenizer.encode(dict(rows)[doc] or "", add_special_tokens=False).ids + [0]
        pieces = sorted((x.piece, x.start, x.length, x.ids_crc32) for x in found if x.doc_id == doc)
        expected = [(k // 16, k, len(ids[k:k + 16]), zlib.crc32(np.array(ids[k:k + 16], "<u4").tobytes())) for k in range(0, len(ids), 16)]
        assert pieces == sorted(expected * [r[0] for r in rows].count(doc))
    assert len({(x.sequence_id, x.offset) for x in found}) == len(found)
    assert pack_documents(documents_of(rows).where("false"), PATH).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with small_text_batches(spark, 10):
        sizes = spark.range(0, 95, 1, 1).mapInArrow(_batch_sizes, "n long").collect()
    assert [r.n for r in sizes] == [10] * 9 + [5] and spark.conf.get(name) == before
