"""Quality scores by attention over passages.

A document is a bag of passages. Each passage is encoded by how its characters follow
each other and how its words repeat. A small network gives every passage a gated
attention weight and scores the weighted sum, so one label per document teaches which
passages give a document away. Training needs a bounded sample; scoring reads every
passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.words import LOWER, Chunk, find_words, hash_words, text_chunks

PASSAGE_WORDS = 80
#: Labelled documents to learn from at most, per label value.
SAMPLE_PER_LABEL = 3000
#: Passages to learn from at most in each of them, spread over the text. Scores read all passages.
SAMPLE_PASSAGES = 64
HIDDEN, ATTENTION = 24, 12

#: Character classes whose successions describe a passage.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r", ".", ",;:", "!?", "#*$%&", "|<>")
N_CLASSES = len(_CLASSES) + 2
_CLASS_OF = np.full(256, N_CLASSES - 2)
_CLASS_OF[128:] = N_CLASSES - 1
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members.encode())] = _number
FEATURES = N_CLASSES**2 + 4


def encode_passages(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a chunk and the row of each. A text without words is one passage of zeros."""
    words, rows = find_words(chunk), len(chunk)
    counts = words.per_row(rows)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first_passage = np.cumsum(passages) - passages
    position = np.arange(len(words.row)) - (np.cumsum(counts) - counts)[words.row]
    of_word = first_passage[words.row] + position // PASSAGE_WORDS
    total = int(passages.sum())
    features = np.zeros((total, FEATURES), np.float32)
    if len(words.row):
        # A byte belongs to the passage of the last word that began before it.
        of_byte = of_word[np.maximum(np.searchsorted(words.begin, np.arange(len(chunk.data)), "right") - 1, 0)]
        kind = _CLASS_OF[chunk.data]
        same = of_byte[1:] == of_byte[:-1]
        cell = (of_byte[1:] * N_CLASSES + kind[:-1]) * N_CLASSES + kind[1:]
        follows = np.bincount(cell[same], minlength=total * N_CLASSES**2).reshape(total, -1)
        features[:, :-4] = np.sqrt(follows / np.maximum(1, follows.sum(1, keepdims=True)))
        hashes = hash_words(LOWER[chunk.data], words)
        size = np.maximum(1, np.bincount(of_word, minlength=total))
        in_passage = hashes ^ (of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        owner = of_word[np.unique(in_passage, return_index=True)[1]]
        repeat = np.bincount(of_word[1:], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]), total)
        length = np.bincount(of_word, words.end - words.begin, total)
        features[:, -4] = np.bincount(owner, minlength=total) / size
        features[:, -3] = repeat / size
        features[:, -2] = np.minimum(length / size / 10, 3)
        features[:, -1] = np.minimum(size / PASSAGE_WORDS, 1)
    return features, np.repeat(np.arange(rows), passages)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over the passages of a document, trained with Adam."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "look": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "score": (HIDDEN,), "bias": (1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        e = (look * gate) @ w["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[rows])
        a = e / _sums(e, starts)[rows]
        z = _sums(a[:, None] * h, starts)
        return h, look, gate, a, z, _sigmoid(z @ w["score"] + w["bias"])

    def predict(self, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score of each document; ``rows`` ascends without gaps."""
        return self._forward(x, np.flatnonzero(np.diff(rows, prepend=-1)), rows)[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, steps: int = 1500, batch: int = 64) -> AttentionModel:
        random, w = np.random.default_rng(5), self.weights
        mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
        for _ in range(1 + steps * batch // len(bags)):
            order = random.permutation(len(bags))
            for some in (order[i : i + batch] for i in range(0, len(order), batch)):
                x = np.concatenate([bags[i] for i in some])
                sizes = np.array([len(bags[i]) for i in some])
                rows, starts = np.repeat(np.arange(len(some)), sizes), np.cumsum(sizes) - sizes
                h, look, gate, a, z, p = self._forward(x, starts, rows)
                d = (p - labels[some]) * importance[some] / len(some)
                dz = d[:, None] * w["score"]
                da = (dz[rows] * h).sum(1)
                de = a * (da - _sums(a * da, starts)[rows])
                dm = de[:, None] * w["weigh"]
                dl, dg = dm * gate * (1 - look**2), dm * look * gate * (1 - gate)
                dh = (a[:, None] * dz[rows] + dl @ w["look"].T + dg @ w["gate"].T) * (1 - h**2)
                slopes = {"encode": x.T @ dh, "shift": dh.sum(0), "look": h.T @ dl, "gate": h.T @ dg, "weigh": (look * gate).T @ de, "score": z.T @ d, "bias": d.sum(keepdims=True)}
                step += 1
                for k, g in slopes.items():
                    g = g + 1e-4 * w[k]
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] = (w[k] - 0.005 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled documents of each label value, picked by a hash of the id: doc_id, text, label."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("label in (0, 1)").dropDuplicates(["doc_id"])
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most) for value in (0, 1)]
    # Two short lists of ids with a fixed limit: safe to broadcast.
    return documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").dropDuplicates(["doc_id"])


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            features, rows = encode_passages(chunk)
            ends = np.cumsum(np.bincount(rows, minlength=len(chunk)))
            bags = [features[np.unique(np.linspace(start, end - 1, SAMPLE_PASSAGES).astype(int))] for start, end in zip(np.append(0, ends), ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(chunk.first, len(chunk)), batch.column("label").slice(chunk.first, len(chunk)),
                    pa.array([bag.astype(np.float16).tobytes() for bag in bags], pa.binary()),
                ],
                ["doc_id", "label", "passages"],
            )


def train_quality_model(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_PER_LABEL) -> AttentionModel | None:
    """Fit a model to labels.quality; None without labelled documents of both kinds.

    Spark encodes the sample, whose size is bounded by ``most`` and SAMPLE_PASSAGES, however
    long the texts are; the driver fits the network. Both label values count by their share among the labels.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sample = labelled_sample(documents, labels, "quality", most)
    found = sample.select("doc_id", "text", F.col("label").cast("int")).mapInArrow(_encode_batches, f"doc_id {id_type}, label int, passages binary").collect()
    found.sort(key=lambda r: r.doc_id)
    target = np.array([r.label for r in found], np.float32)
    if len(set(target.tolist())) < 2:
        return None
    shares = {r.quality: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    weight = {k: n / max(1, (target == k).sum()) for k, n in shares.items()}
    importance = np.array([weight[int(t)] for t in target])
    bags = [np.frombuffer(r.passages, np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return AttentionModel().fit(bags, target, importance / importance.mean())


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Score every whole text from 0 to 1 (higher: label 1 is likelier): columns doc_id, score.

    Null and empty texts are one empty passage. Without a model all scores are 0.5.
    Repeated rows get equal scores.
    """
    if model is None:
        return documents.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                scores = model.predict(*encode_passages(chunk)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(scores)], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
