"""Quality classifier: attention-based multiple-instance learning over passages.

A document is a bag of passages. Every passage of the whole text is encoded, a gated
attention layer learns from document labels alone which passages decide, and the
attention-weighted mean of the passages is scored. So one bad passage in a long text can
count, although no passage was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.llm.hashing import word_bounds, word_hashes
from assetflow.llm.texts import byte_views, documents, fold

PASSAGE_BYTES = 1000
SLICE_BYTES = 1_000_000
TRAINING_DOCUMENTS = 6000
HIDDEN, GATE = 24, 12


def _byte_classes() -> np.ndarray:
    """A class number per byte: letters by case, digits, kinds of marks, non-ASCII bytes."""
    classes = np.full(256, 11, np.int64)
    for number, members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".", ",;:", "!?", "'\"()-", "@/_=&"]):
        classes[list(members.encode())] = number
    classes[128:] = 10
    return classes


CLASSES = _byte_classes()
KINDS = int(CLASSES.max()) + 1
WIDTH = KINDS * KINDS + 4


def passages(data: np.ndarray) -> np.ndarray:
    """One feature row per passage of ``PASSAGE_BYTES``; an empty text has one row of zeros.

    Features are the shares of byte-class pairs, the share of distinct words, of words
    that repeat the word before, the mean word length and how full the passage is.
    """
    rows = []
    for start in range(0, max(len(data), 1), SLICE_BYTES):
        part = data[start : start + SLICE_BYTES]
        count = max(1, -(-len(part) // PASSAGE_BYTES))
        features = np.zeros((count, WIDTH), np.float32)
        if len(part) > 1:
            kinds = CLASSES[part]
            place = np.arange(len(part) - 1) // PASSAGE_BYTES
            pairs = np.bincount((place * KINDS + kinds[:-1]) * KINDS + kinds[1:], minlength=count * KINDS * KINDS)
            size = np.bincount(place, minlength=count)
            features[:, :-4] = np.sqrt(pairs.reshape(count, -1) / np.maximum(size, 1)[:, None])
            features[:, -1] = size / PASSAGE_BYTES
            words, (starts, ends) = word_hashes(part), word_bounds(part)
            if len(words):
                place = starts // PASSAGE_BYTES
                total = np.maximum(np.bincount(place, minlength=count), 1)
                known = np.unique((words & np.uint64((1 << 40) - 1)) | (place.astype(np.uint64) << np.uint64(40)))
                features[:, -4] = np.bincount((known >> np.uint64(40)).astype(np.int64), minlength=count) / total
                same = place[1:][words[1:] == words[:-1]]
                features[:, -3] = np.bincount(same, minlength=count) / total
                features[:, -2] = np.minimum(np.bincount(place, ends - starts, count) / total / 10, 5)
        rows.append(features)
    return rows[0] if len(rows) == 1 else np.concatenate(rows)


class AttentionModel:
    """Gated attention over encoded passages, trained by gradient descent on whole documents."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, HIDDEN), "signal": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(HIDDEN), "bias": np.zeros(1)}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``rows``, whose documents begin at ``starts``."""
        w = self.weights
        x = (rows - self.mean) * self.scale
        hidden = np.maximum(x @ w["encode"] + w["encode_bias"], 0)
        signal, gate = np.tanh(hidden @ w["signal"]), 1 / (1 + np.exp(-np.clip(hidden @ w["gate"], -30, 30)))
        sizes = np.diff(np.append(starts, len(rows)))
        logits = (signal * gate) @ w["attend"]
        share = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        bag = np.add.reduceat(share[:, None] * hidden, starts)
        output = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))
        return {"x": x, "hidden": hidden, "signal": signal, "gate": gate, "share": share, "bag": bag, "output": output, "sizes": sizes}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss for every weight."""
        w, f = self.weights, self.forward(rows, starts)
        error = (f["output"] - wanted) / len(wanted)
        to_bag = np.repeat(error, f["sizes"])[:, None] * w["score"]
        value = (to_bag * f["hidden"]).sum(axis=1)
        mean_value = np.repeat(np.add.reduceat(f["share"] * value, starts), f["sizes"])
        to_logit = f["share"] * (value - mean_value)
        both = to_logit[:, None] * w["attend"]
        to_signal = both * f["gate"] * (1 - f["signal"] ** 2)
        to_gate = both * f["signal"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["share"][:, None] * to_bag + to_signal @ w["signal"].T + to_gate @ w["gate"].T
        to_hidden *= f["hidden"] > 0
        return {
            "encode": f["x"].T @ to_hidden, "encode_bias": to_hidden.sum(axis=0), "signal": f["hidden"].T @ to_signal,
            "gate": f["hidden"].T @ to_gate, "attend": (f["signal"] * f["gate"]).T @ to_logit,
            "score": f["bag"].T @ error, "bias": np.array([error.sum()]),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, passes: int = 40, batch: int = 128, rate: float = 3e-3) -> AttentionModel:
        """Train on one array of passages per document. Without documents every score is 0.5."""
        if not bags:
            self.weights = {k: np.zeros_like(v) for k, v in self.weights.items()}
            return self
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), 1 / (every.std(axis=0) + 0.02)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        random, step = np.random.default_rng(1), 0
        for _ in range(passes):
            order = random.permutation(len(bags))
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                sizes = [len(bags[i]) for i in chosen]
                found = self.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
                step += 1
                for name, gradient in found.items():
                    first, second = moments[name]
                    gradient = gradient + 1e-4 * self.weights[name]
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient ** 2 - second)
                    self.weights[name] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Quality of each document, from 0 to 1."""
        if not bags:
            return np.zeros(0)
        return self.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["output"]


def train_quality_model(docs: DataFrame, labels: DataFrame, documents_used: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model to labelled documents (``doc_id``, ``quality`` 0 or 1; null labels are skipped).

    At most ``documents_used`` of them are used, chosen by a hash of their id, so what
    reaches the driver (one row of features per passage) does not grow with the corpus.
    """
    chosen = (
        labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_used)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages(view).tobytes() for view in byte_views(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"].cast(pa.int32()), "passages": pa.array(rows, pa.binary())})

    rows = labelled.mapInArrow(run, "doc_id long, quality int, passages binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in rows["passages"].to_pylist()]
    return AttentionModel().fit(bags, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts are scored as empty bags."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                scores = shared.value.score([passages(view) for view in byte_views(part["text"])])
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                scores = shared.value.score([passages(view) for view in byte_views(part["text"])])
                yield part.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out third of the labels."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
