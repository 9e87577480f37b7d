"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word of a text from both ends and gives every byte a
probability for each language; a document's probabilities are pooled over all
its bytes.  It is trained in numpy by backpropagation through time on a bounded
sample of labelled documents and sent to the tasks, where every distinct word
of a run of texts is read once and counted as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.text import slices, span_hashes, word_spans

UNKNOWN = "und"
STEPS = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class Training:
    """Limits of the training sample and of the fit."""

    documents_per_language: int = 500
    words_per_document: int = 150
    hidden: int = 12
    updates: int = 700
    batch: int = 512
    rate: float = 0.01


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _pad(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backward: bool) -> np.ndarray:
    """Bytes of every span, one row a position, read from the front or from the back."""
    step = np.arange(STEPS)[:, None]
    at = lengths - 1 - step if backward else np.broadcast_to(step, (STEPS, len(lengths)))
    return LOWER[data[np.clip(starts + np.clip(at, 0, None), 0, len(data) - 1)]]


class ByteNetwork:
    """Two gated recurrent layers, one for each reading direction, and a softmax at every byte."""

    def __init__(self, languages: list[str], hidden: int, seed: int = 1):
        r = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights |= {f"{way}_in": r.normal(0, 0.3, (256, 3 * hidden)), f"{way}_gates": r.normal(0, hidden ** -0.5, (hidden, 2 * hidden)),
                             f"{way}_state": r.normal(0, hidden ** -0.5, (hidden, hidden)), f"{way}_out": r.normal(0, hidden ** -0.5, (hidden, len(languages)))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _step(self, way: str, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        h, w = self.hidden, self.weights
        given = w[f"{way}_in"][codes]
        gates = _sigmoid(given[:, :2 * h] + state @ w[f"{way}_gates"])
        keep, reset = gates[:, :h], gates[:, h:]
        fresh = np.tanh(given[:, 2 * h:] + (reset * state) @ w[f"{way}_state"])
        return keep * state + (1 - keep) * fresh, keep, reset, fresh

    def position_probabilities(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per span the sum over its bytes of the languages' probabilities; spans come longest first."""
        scores = np.zeros((STEPS, len(starts), len(self.languages)), np.float32)
        active = np.searchsorted(-lengths, -np.arange(STEPS), "left")
        rows = np.arange(len(starts))
        for way in "fb":
            codes = _pad(data, starts, lengths, way == "b")
            state = np.zeros((len(starts), self.hidden), np.float32)
            for t, n in enumerate(active):
                state = self._step(way, codes[t, :n], state[:n])[0]
                at = np.full(n, t) if way == "f" else lengths[:n] - 1 - t
                scores[at, rows[:n]] += state @ self.weights[f"{way}_out"]
        scores = np.exp(scores + self.weights["bias"])
        scores /= scores.sum(axis=2, keepdims=True)
        scores *= (np.arange(STEPS)[:, None] < lengths)[:, :, None]
        return scores.sum(axis=0)

    def gradients(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the weighted cross-entropy at every byte."""
        n, h, w = len(starts), self.hidden, self.weights
        inside = np.arange(STEPS)[:, None] < lengths
        past, scores = {}, np.zeros((STEPS, n, len(self.languages)), np.float32) + w["bias"]
        rows = np.arange(n)
        place = {"f": np.repeat(np.arange(STEPS)[:, None], n, 1), "b": np.clip(lengths - 1 - np.arange(STEPS)[:, None], 0, None)}
        for way in "fb":
            codes, state, past[way] = _pad(data, starts, lengths, way == "b"), np.zeros((n, h), np.float32), []
            for t in range(STEPS):
                new, *parts = self._step(way, codes[t], state)
                past[way].append((codes[t], state, *parts, new))
                state = new
                scores[place[way][t], rows] += (state @ w[f"{way}_out"]) * inside[t][:, None]
        slope = np.exp(scores - scores.max(axis=2, keepdims=True))
        slope /= slope.sum(axis=2, keepdims=True)
        slope[:, rows, label] -= 1
        slope *= (inside * weight / (inside * weight).sum())[:, :, None].astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["bias"] = slope.sum(axis=(0, 1))
        for way in "fb":
            back = np.zeros((n, h), np.float32)
            for t in reversed(range(STEPS)):
                codes, state, keep, reset, fresh, new = past[way][t]
                here = slope[place[way][t], rows] * inside[t][:, None]
                out[f"{way}_out"] += new.T @ here
                back = back + here @ w[f"{way}_out"].T
                d_fresh = back * (1 - keep) * (1 - fresh ** 2)
                d_reset_state = d_fresh @ w[f"{way}_state"].T
                d_gates = np.concatenate([back * (state - fresh) * keep * (1 - keep), d_reset_state * state * reset * (1 - reset)], axis=1)
                out[f"{way}_state"] += (reset * state).T @ d_fresh
                out[f"{way}_gates"] += state.T @ d_gates
                np.add.at(out[f"{way}_in"], codes, np.concatenate([d_gates, d_fresh], axis=1))
                back = back * keep + d_reset_state * reset + d_gates @ w[f"{way}_gates"].T
        return out

    def fit(self, words: list[bytes], label: np.ndarray, plan: Training) -> None:
        """Adam on random batches of words; every language weighs the same."""
        r = np.random.default_rng(2)
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(x) for x in words])
        starts = np.cumsum(sizes) - sizes
        weight = (1 / np.bincount(label, sizes, len(self.languages)).clip(1))[label]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, plan.updates + 1):
            take = r.integers(0, len(words), plan.batch)
            rate = plan.rate * (1 - 0.9 * n / plan.updates)
            for k, g in self.gradients(data, starts[take], sizes[take], label[take], weight[take]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)


def train(labelled: DataFrame, plan: Training = Training()) -> ByteNetwork | None:
    """A network fitted on a sample of ``labelled`` (doc_id, text, lang); None without any words.

    The sample holds the same documents on every run: per language those whose
    doc_id hashes lowest, and from each of them words spread over its text.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(lowest))
              .where(F.col("n") <= plan.documents_per_language).select("doc_id", "lang"))
    words = F.split("text", r"[\x20\x09-\x0D]+")
    step = F.ceil(F.size("words") / F.lit(plan.words_per_document)).cast("int")
    spread = F.filter("words", lambda w, k: (k % F.col("step") == 0) & (w != ""))
    # a few hundred ids per language: small enough to send to every task
    sample = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "lang", words.alias("words"))
              .withColumn("step", step).select("doc_id", "lang", F.transform(spread, lambda w: F.substring(w, 1, STEPS)).alias("words")))
    rows = sorted((doc, lang, words) for doc, lang, words in sample.collect())
    languages = sorted({lang for _, lang, words in rows if words})
    if not languages:
        return None
    pairs = [(w.encode()[:STEPS], languages.index(lang)) for _, lang, words in rows for w in words]
    network = ByteNetwork(languages, plan.hidden)
    network.fit([w for w, _ in pairs], np.array([k for _, k in pairs]), plan)
    return network


def _predictions(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for rows, data, offsets in slices(batch["text"], 2 << 20):
                starts, ends, first = word_spans(data, offsets)
                found = np.zeros((len(offsets) - 1, len(network.languages)))
                if len(starts):
                    _, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                    # words longer than the network's reach are read in pieces
                    parts = -(-(ends[one] - starts[one]) // STEPS)
                    owner = np.repeat(np.arange(len(one)), parts)
                    piece = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                    at = starts[one][owner] + STEPS * piece
                    lengths = np.minimum(ends[one][owner] - at, STEPS)
                    order = np.argsort(-lengths, kind="stable")
                    sums = np.zeros((len(owner), len(network.languages)))
                    for k in range(0, len(order), 16384):
                        some = order[k:k + 16384]
                        sums[some] = network.position_probabilities(data, at[some], lengths[some])
                    words = np.add.reduceat(sums, np.cumsum(parts) - parts)
                    total = np.concatenate([np.zeros((1, len(network.languages))), np.cumsum(words[which], axis=0)])
                    found = total[first[1:]] - total[first[:-1]]
                best = found.argmax(axis=1)
                letters = batch["letters"][rows].to_numpy(zero_copy_only=False)
                share = np.where(letters, found.max(axis=1) / found.sum(axis=1).clip(1e-9), 0.0)
                names = np.where(letters, np.array(network.languages, object)[best], UNKNOWN)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][rows], "lang_pred": pa.array(names, pa.string()), "score": share.clip(0, 1)})
    return run


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from the text alone.

    ``score`` is the share of the predicted language in the probabilities of all
    bytes.  Null texts and texts without a letter are ``und`` with score 0, and
    so is everything if nothing could be learned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return docs.select("doc_id", "text", letters).mapInArrow(_predictions(shared), "doc_id long, lang_pred string, score double")
