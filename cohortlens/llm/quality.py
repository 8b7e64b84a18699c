"""Document quality by attention-based multiple-instance learning.

Labels judge whole documents, but a few bad passages can spoil one.  So a
document is a bag of passages.  Each passage is encoded from the kinds of
characters that follow each other in it and from how well it compresses,
which tells repetition in any language.  Gated attention, learned from the
document labels alone, weighs the passages; the document's score comes from
the weighted mean of their encodings.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import common

THRESHOLD = 0.7
# Labelled text that a model is fitted on, chosen by a hash of the document id.
TRAIN_BYTES = 32_000_000
# Longest passage; a text is cut into equal passages of at most this size.
PASSAGE_BYTES = 512
# Text whose passages are encoded at a time.
PART_BYTES = 4_000_000
# Training steps, documents in each, step size and decay of the weights; numbers that encode a passage and its attention.
STEPS, BATCH_DOCUMENTS, STEP_SIZE, DECAY, ENCODING, ATTENTION = 2_000, 64, 3e-3, 1e-4, 24, 12

# Kinds of bytes: one for each group of characters below, then other ASCII and three for the bytes of other letters.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".", ",;:", "!?", "\"'`", "()[]{}", "-_", "|/\\", "#$%&*@^~+=<>"]
N_KINDS = len(KINDS) + 3
KIND = np.full(256, len(KINDS), "uint8")
for _kind, _characters in enumerate(KINDS):
    KIND[list(_characters.encode())] = _kind
# In the letters most often used besides ASCII, second bytes below 0xA0 stand for capitals.
KIND[0x80:0xA0], KIND[0xA0:] = len(KINDS) + 1, len(KINDS) + 2
WIDTH = N_KINDS * N_KINDS + 1


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the number of passages of each text (one for an empty text)."""
    sizes = np.array([len(t) for t in texts], "int64")
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    features = np.zeros((counts.sum(), WIDTH), "float32")
    data = b"".join(texts)
    # Equal passages: the i-th of n begins at i/n of the text.
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + number * sizes[owner] // counts[owner]
    lengths = np.diff(np.append(starts, len(data)))
    if data:
        kinds = KIND[np.frombuffer(data, "uint8")].astype("int64")
        pairs = kinds[:-1] * N_KINDS + kinds[1:]
        passage = np.repeat(np.arange(len(starts)), lengths)
        inside = passage[:-1] == passage[1:]
        found = np.bincount((passage[:-1] * (WIDTH - 1) + pairs)[inside], minlength=len(starts) * (WIDTH - 1)).reshape(len(starts), -1)
        # Square roots keep rare pairs visible beside the common ones.
        features[:, :-1] = np.sqrt(found / np.maximum(1, lengths - 1)[:, None])
        packed = [len(zlib.compress(data[a:a + n], 1)) for a, n in zip(starts.tolist(), lengths.tolist())]
        features[:, -1] = np.minimum(1.5, np.array(packed) / np.maximum(1, lengths))
    return features, counts


@dataclass
class QualityModel:
    """Weights by name, or only the share of good documents where labels hold one class."""

    weights: dict[str, np.ndarray]
    base_rate: float

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents from the features of their passages, with all steps on the way."""
        w, first = self.weights, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        v, u = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        a = (v * u) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), counts))
        a /= np.repeat(np.add.reduceat(a, first), counts)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "v": v, "u": u, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ w["judge"] + w["judge_0"])))}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.weights:
            return np.full(len(texts), self.base_rate)
        return self.forward(*encode_passages(texts))["score"].astype("float64")

    def to_json(self) -> str:
        return json.dumps({k: [list(w.shape), base64.b64encode(w.astype("<f4").tobytes()).decode()] for k, w in self.weights.items()})

    @classmethod
    def from_json(cls, text: str, base_rate: float) -> QualityModel:
        return cls({k: np.frombuffer(base64.b64decode(w), "<f4").reshape(shape) for k, (shape, w) in json.loads(text).items()}, base_rate)


def gradients(model: QualityModel, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss over some documents, for each weight."""
    w, s = model.weights, model.forward(x, counts)
    first, h, v, u, a = np.cumsum(counts) - counts, s["h"], s["v"], s["u"], s["a"]
    d_logit = (s["score"] - labels) / len(labels)
    d_z = np.repeat(d_logit[:, None] * w["judge"], counts, axis=0)
    d_a = (d_z * h).sum(1)
    # Softmax within each document.
    d_a = a * (d_a - np.repeat(np.add.reduceat(a * d_a, first), counts))
    d_v, d_u = d_a[:, None] * w["attend"] * u * (1 - v * v), d_a[:, None] * w["attend"] * v * u * (1 - u)
    d_h = (a[:, None] * d_z + d_v @ w["content"].T + d_u @ w["gate"].T) * (1 - h * h)
    return {"encode": x.T @ d_h, "encode_0": d_h.sum(0), "content": h.T @ d_v, "gate": h.T @ d_u, "attend": (v * u).T @ d_a,
            "judge": s["z"].T @ d_logit, "judge_0": d_logit.sum()}


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit the encoder, the attention and the judge together, by Adam on small groups of documents."""
    x, counts = encode_passages(texts)
    firsts = np.cumsum(counts) - counts
    draw = np.random.default_rng(seed)
    shapes = {"encode": (WIDTH, ENCODING), "encode_0": (ENCODING,), "content": (ENCODING, ATTENTION), "gate": (ENCODING, ATTENTION),
              "attend": (ATTENTION,), "judge": (ENCODING,), "judge_0": ()}
    model = QualityModel({k: np.asarray(draw.normal(0, shape[0] ** -0.5 if shape else 0, shape), "float32") for k, shape in shapes.items()}, 0.0)
    mean, spread = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))
    waiting = np.empty(0, "int64")
    for step in range(1, STEPS + 1):
        if not len(waiting):
            waiting = draw.permutation(len(texts))
        chosen, waiting = waiting[:BATCH_DOCUMENTS], waiting[BATCH_DOCUMENTS:]
        rows = np.concatenate([np.arange(firsts[i], firsts[i] + counts[i]) for i in chosen])
        for k, slope in gradients(model, x[rows], counts[chosen], labels[chosen]).items():
            slope = slope + DECAY * model.weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.999 * spread[k] + 0.001 * slope * slope
            change = STEP_SIZE * mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)
            model.weights[k] = (model.weights[k] - change).astype("float32")
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, train_bytes: int = TRAIN_BYTES) -> QualityModel:
    """Fit on about ``train_bytes`` of labelled text, from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Rows with a null id, label or text are left out.  One task fits the
    model; the bound on its texts holds for any number and length of
    documents.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(common.small_side(common.stored(labelled, "quality-labels")), "doc_id")
    n, good, size = rows.agg(F.count(F.lit(1)), F.avg("label"), F.sum(F.octet_length("text"))).first()
    if not n or good in (0.0, 1.0):
        return QualityModel({}, 1.0 if good is None else good)
    part = min(1.0, train_bytes / max(1, size))
    chosen = common.stored(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000), "quality-texts")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([b.assign(text=[t.encode() for t in b["text"]]) for b in batches]).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [train(held["text"].tolist(), held["label"].to_numpy("float32")).to_json()]})

    return QualityModel.from_json(chosen.coalesce(1).mapInPandas(fit, "model string").first()["model"], good)


def add_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and score, from 0 to 1, high for good documents; null reads as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, first = [], 0, 0
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held > PART_BYTES or i + 1 == batch.num_rows:
                    yield pa.record_batch([batch.column(0)[first:i + 1], pa.array(model.scores(texts))], names=["doc_id", "score"])
                    texts, held, first = [], 0, i + 1

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training so that scores can be judged on it."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every stored document."""
    docs = common.documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return add_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
