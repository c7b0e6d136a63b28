"""Language identification with a small convolutional network over bytes, in numpy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.batches import small_batches
from tablewarden.llm.words import utf8

PREDICTION = "struct<lang:string, score:double>"


@dataclass
class ByteConvNet:
    """Byte embedding, filters of several widths, the maximum of each filter over a window, and softmax.

    A window is ``length`` bytes; shorter texts are padded with zero bytes.
    """

    labels: list[str]
    length: int = 256
    widths: Sequence[int] = (2, 3, 4)
    filters: int = 16
    depth: int = 6
    seed: int = 0
    params: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.params = {"embed": make(256, self.depth, scale=0.5)}
        for w in self.widths:
            self.params[f"filter{w}"] = make(w * self.depth, self.filters, scale=(w * self.depth) ** -0.5)
            self.params[f"bias{w}"] = np.zeros(self.filters, np.float32)
        self.params["out"] = make(len(self.widths) * self.filters, len(self.labels), scale=0.1)
        self.params["out_bias"] = np.zeros(len(self.labels), np.float32)

    def _grams(self, windows: np.ndarray, width: int) -> np.ndarray:
        """The embedded bytes under a filter at each position: (windows, positions, width * depth)."""
        vectors = self.params["embed"][windows]
        positions = windows.shape[1] - width + 1
        return np.concatenate([vectors[:, j : j + positions] for j in range(width)], axis=2)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Scores of each window before softmax."""
        pooled = [
            (self._grams(windows, w) @ self.params[f"filter{w}"]).max(1) + self.params[f"bias{w}"] for w in self.widths
        ]
        return np.maximum(np.concatenate(pooled, 1), 0) @ self.params["out"] + self.params["out_bias"]

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 3e-3) -> None:
        """Minimise cross-entropy with Adam."""
        rng = np.random.default_rng(self.seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for lo in range(0, len(order), batch):
                step += 1
                for k, g in self._gradients(windows[order[lo : lo + batch]], labels[order[lo : lo + batch]]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    scale = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.params[k] -= (scale * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, rows = self.params, np.arange(len(x))
        grams = {w: self._grams(x, w) for w in self.widths}
        maps = {w: g @ p[f"filter{w}"] for w, g in grams.items()}
        peak = {w: m.argmax(1) for w, m in maps.items()}
        pooled = np.concatenate([maps[w].max(1) + p[f"bias{w}"] for w in self.widths], 1)
        active = np.maximum(pooled, 0)
        scores = active @ p["out"] + p["out_bias"]
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[rows, y] -= 1
        error /= len(x)
        grads = {"out": active.T @ error, "out_bias": error.sum(0), "embed": np.zeros_like(p["embed"])}
        back = (error @ p["out"].T) * (pooled > 0)
        for i, w in enumerate(self.widths):
            part = back[:, i * self.filters : (i + 1) * self.filters]
            at = grams[w][rows[:, None], peak[w]]  # the bytes under each filter's maximum
            grads[f"filter{w}"] = np.einsum("nfd,nf->df", at, part)
            grads[f"bias{w}"] = part.sum(0)
            through = (part[:, :, None] * p[f"filter{w}"].T[None]).reshape(len(x), self.filters, w, self.depth)
            np.add.at(grads["embed"], x[rows[:, None, None], peak[w][:, :, None] + np.arange(w)], through)
        return grads


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows that cover each text begin, and whose they are."""
    count = -(-np.diff(offsets) // length)
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[owner] + nth * length, owner


def take_windows(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The bytes of some windows; what lies beyond ``end`` (that of the text) is zero."""
    at = start[:, None] + np.arange(length)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def train_language_model(
    labelled: DataFrame, per_language: int = 300, sample_windows: int = 64, length: int = 256, seed: int = 0
) -> ByteConvNet | None:
    """Fit a network on ``labelled`` (``text``, ``lang``); ``None`` if there is nothing to learn from.

    It learns from ``per_language`` different texts of each language, chosen by hash.  Of a text with more than
    ``sample_windows`` windows, so many are drawn by hash from all over it.  Copies of a text count once.  Only
    this sample reaches the driver.
    """
    labelled = labelled.where("lang IS NOT NULL AND text != ''").withColumn("key", F.xxhash64(F.lit(seed), "text"))
    texts = labelled.select("lang", "key").distinct()
    # about 8 times the sample is ranked, however large the languages are
    one_in = texts.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.count("*") / (8 * per_language))).alias("one_in"))
    chosen = (
        texts.join(F.broadcast(one_in), "lang").where(F.pmod("key", "one_in") == 0)
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("key"))).where(F.col("nth") <= per_language)
    )
    last = F.floor((F.octet_length("text") - 1) / length).cast("int")
    by_hash = F.array_sort(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64("key", i).alias("hash"), i.alias("nth"))))
    windows = F.transform(F.slice(by_hash, 1, sample_windows), lambda w: F.col("text").cast("binary").substr(w.nth * length + 1, F.lit(length)))
    sample = (
        labelled.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"])
        .groupBy("lang", "key").agg(F.min(windows).alias("windows")).orderBy("lang", "key").select("lang", F.explode("windows").alias("window")).toArrow()
    )
    if not len(sample):
        return None
    langs = sample["lang"].to_pylist()
    net = ByteConvNet(sorted(set(langs)), length, seed=seed)
    data = np.frombuffer(b"".join(w.ljust(length, b"\0") for w in sample["window"].to_pylist()), np.uint8)
    net.train(data.reshape(-1, length), np.array([net.labels.index(x) for x in langs]))
    return net


def identify_language(docs: DataFrame, net: ByteConvNet | None, step: int = 256) -> DataFrame:
    """``docs`` with a column ``prediction``: the language of each whole text and its probability.

    Every text is cut into windows that cover all its bytes.  ``step`` windows go through the network at a
    time, and a text's language is that of its mean scores, weighted by the bytes in each window.  NULL
    texts and texts without any letter are ``und`` with score 0, and so are all texts if ``net`` is ``None``.
    """
    small_batches(docs)
    model = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        net = model.value
        data, offsets = utf8(texts)
        sums = np.zeros((len(texts), len(net.labels)))
        start, owner = window_starts(offsets, net.length)
        for lo in range(0, len(start), step):
            some = slice(lo, lo + step)
            windows = take_windows(data, start[some], offsets[owner[some] + 1], net.length)
            np.add.at(sums, owner[some], net.logits(windows) * (windows != 0).sum(1)[:, None])
        mean = sums / np.maximum(np.diff(offsets), 1)[:, None]
        odds = np.exp(mean - mean.max(1, keepdims=True))
        best = odds.argmax(1)
        score = odds[np.arange(len(best)), best] / odds.sum(1)
        return pa.StructArray.from_arrays([pa.array([net.labels[i] for i in best], pa.string()), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return docs.withColumn("prediction", unknown)
    return docs.withColumn("prediction", F.when(F.col("text").rlike(r"\p{L}"), predict("text")).otherwise(unknown))
