"""Scoring documents by cross-entropy difference between two n-gram models.

A target model is counted on documents known to be good, a background model on
all documents.  Both are interpolated bigram models over the vocabulary of all
documents.  The score of a document is the mean over its words of the background
model's loss minus the target model's loss: high scores read like the target.  A
document's own words are taken out of the counts that score it, or it would look
familiar to every model that it helped to count.

Words and pairs of words are counted by 64-bit keys, all of them.  Documents are
packed into blocks; each block sends its distinct keys to the ranges of keys
that they belong to, and gets back how often all documents have them.  There are
more blocks and ranges for a larger corpus, not larger ones, and a common word
counts once a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import keys_for_join, stored
from pitchlake.llm.text import mix, slices, span_hashes, word_spans

# Text in a block, and in the blocks whose keys would fill one range.
BLOCK_BYTES = 1 << 24
# Weight of the pair model against the word model.
PAIR_WEIGHT = 0.5
# Weight of an even spread over the vocabulary against the counts of single words.
EVEN_WEIGHT = 0.1
# The lowest bit of a key tells pairs from words.
PAIR = np.uint64(1)

ASKED = "block long, part int, size int, keys binary, n binary, n_target binary"
ANSWERED = "block long, part int, size int, n binary, n_target binary, vocabulary long, words long, words_target long"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers compressed with equal places of their bytes side by side, so small numbers take little room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(packed: pa.ChunkedArray, sizes: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays of a column of packed integers."""
    return [np.ascontiguousarray(np.frombuffer(pa.decompress(x.as_buffer(), 8 * n, "zstd"), np.uint8).reshape(8, n).T).view(kind).ravel() if n else np.zeros(0, kind)
            for x, n in zip(packed, sizes.to_pylist())]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into compressed blocks of about ``BLOCK_BYTES`` of text."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_pydict({"block": [number], "bytes": [size], "docs": [sink.getvalue().to_pybytes()]})

    for batch in batches:
        for rows, data, _ in slices(batch["text"]):
            if held and size + len(data) > BLOCK_BYTES:
                yield block()
                number, held, size = number + 1, [], 0
            held.append(batch.slice(rows.start, rows.stop - rows.start))
            size += len(data)
    if held:
        yield block()


class _Block:
    """The documents of a block, and the keys of their words and of their pairs (a word and the one before)."""

    def __init__(self, docs: pa.Scalar):
        rows = pa.ipc.open_stream(docs.as_buffer()).read_all().combine_chunks()
        self.doc_id = rows["doc_id"]
        self.target = rows["target"].to_numpy()
        words, pairs, counts = [], [], []
        for column in rows["text"].chunks:
            for _, data, offsets in slices(column):
                starts, ends, first = word_spans(data, offsets)
                word = span_hashes(data, starts, ends)
                before = np.zeros_like(word)
                before[1:] = word[:-1]
                before[first[:-1][np.diff(first) > 0]] = 0
                words.append(word & ~PAIR)
                pairs.append(mix(word + before * np.uint64(0xD6E8FEB86659FD93)) | PAIR)
                counts.append(np.diff(first))
        self.count = np.concatenate(counts)
        self.keys = np.concatenate(words + pairs)


def _ask(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct keys in ascending order with their occurrences, cut into ``parts`` equal ranges of keys."""
    lowest = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["block"].to_pylist(), batch["docs"]):
                block = _Block(docs)
                keys, n = np.unique(block.keys, return_counts=True)
                good, n_good = np.unique(block.keys[np.tile(np.repeat(block.target, block.count), 2)], return_counts=True)
                n_target = np.zeros(len(keys), np.int64)
                n_target[np.searchsorted(keys, good)] = n_good
                cuts = np.append(np.searchsorted(keys, lowest), len(keys)).tolist()
                # a range gets a row even without keys, as its answer has a share of the totals
                yield pa.RecordBatch.from_pydict({"block": pa.array([number] * parts, pa.int64()), "part": pa.array(range(parts), pa.int32()), "size": pa.array(np.diff(cuts), pa.int32())} | {
                    "keys": [_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])]} | {
                    name: [_pack(values[a:b]) for a, b in zip(cuts, cuts[1:])] for name, values in (("n", n), ("n_target", n_target))})
    return run


def _answer(asked: pa.Table) -> pa.Table:
    """What all blocks together have of one range's keys, for each block in the order of its keys."""
    sizes = asked["size"]
    keys, which = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in _unpack(asked["keys"], sizes, np.uint64)]), return_inverse=True)
    cuts = np.cumsum([0] + sizes.to_pylist()).tolist()
    single = (keys & PAIR) == 0
    out = {"block": asked["block"], "part": asked["part"], "size": sizes}
    totals = {"vocabulary": int(single.sum())}
    for name, total in (("n", "words"), ("n_target", "words_target")):
        n = np.bincount(which, np.concatenate(_unpack(asked[name], sizes, np.int64)), len(keys)).astype(np.int64)
        totals[total] = int(n[single].sum())
        n = n[which]
        out[name] = pa.array([_pack(n[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.table(out | {name: pa.array([value] * len(asked), pa.int64()) for name, value in totals.items()})


def _occurrences(keys: np.ndarray) -> np.ndarray:
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[which]


def _losses(word: np.ndarray, pair: np.ndarray, opening: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Minus log probability of every word after the one before it, from their counts.

    The share of probability that is spread over the whole vocabulary is the
    same in every model: with add-one smoothing it would be larger in the smaller
    model, and words that neither has seen would speak for that one.
    """
    even = np.where(total > 0, EVEN_WEIGHT, 1.0)
    alone = (1 - even) * word / np.maximum(total, 1) + even / vocabulary
    before = np.zeros(len(word))
    before[1:] = word[:-1]
    weight = np.where(opening | (before < 1), 0.0, PAIR_WEIGHT)
    return -np.log(weight * pair / np.maximum(before, 1.0) + (1 - weight) * alone)


def _score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    block, answers = _Block(blocks["docs"][0]), answers.sort_by("part")
    keys, which = np.unique(block.keys, return_inverse=True)
    vocabulary = sum(answers["vocabulary"].to_pylist())
    models = [(np.concatenate(_unpack(answers[n], answers["size"], np.int64)), sum(answers[words].to_pylist())) for n, words in (("n_target", "words_target"), ("n", "words"))]
    count, first = block.count, np.concatenate([[0], np.cumsum(block.count)])
    means = np.zeros((2, len(count)))
    at = 0
    while at < len(count):  # documents of about a million words at a time
        to = max(at + 1, int(np.searchsorted(first, first[at] + (1 << 20), "right")) - 1)
        n = count[at:to]
        text = np.repeat(np.arange(to - at), n)
        word, pair = which[first[at]:first[to]], which[first[-1] + first[at]:first[-1] + first[to]]
        own_word, own_pair = (_occurrences(text * len(keys) + x) for x in (word, pair))
        opening = np.zeros(len(word), bool)
        opening[first[at:to][n > 0] - first[at]] = True
        for row, (of_all, total) in enumerate(models):
            own = np.repeat(block.target[at:to], n) if row == 0 else 1
            losses = _losses(of_all[word] - own * own_word, of_all[pair] - own * own_pair, opening, total - own * n[text], vocabulary)
            means[row, at:to] = np.bincount(text, losses, to - at) / np.maximum(n, 1)
        at = to
    target, background = means
    return pa.table({"doc_id": block.doc_id, "n_words": count} | {
        name: pa.array(x, mask=count == 0) for name, x in (("target_loss", target), ("background_loss", background), ("score", background - target))})


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) for every row of ``docs`` (doc_id, text).

    ``target_ids`` (doc_id) names the documents of the target model; the
    background model counts all.  Losses are nats a word.  Texts without words,
    null included, have null losses and score.  Without any target document the
    target model knows nothing and takes all words as equally likely.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = stored(target_ids.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("target")).where("doc_id is not null").distinct())
    marked = docs.join(keys_for_join(ids), "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    blocks = stored(marked.mapInArrow(_blocks, "block long, bytes long, docs binary"))
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    answers = blocks.mapInArrow(_ask(parts), ASKED).groupBy("part").applyInArrow(_answer, ANSWERED)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, SCORES)
