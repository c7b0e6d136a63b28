"""Reject low-quality and toxic documents, with evidence from the text and from its site."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import forget_other_work, small_batches
from tablewarden.llm.words import PLAIN, word_batches
from tablewarden.operators.ordered import lineage_cut

#: The labels that speak against a document, and the value that does.
AGAINST = {"quality": 0, "toxic": 1}


def text_features(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For runs of texts: the distinct word hashes of each text, and its dense features.

    Dense features are the square roots of the shares of the 128 ASCII bytes, the share of distinct words,
    the length, and whether there are no words.
    """
    for row, stop, words in word_batches(texts, PLAIN, 4 << 20):
        n, size, count = stop - row, np.diff(words.offsets), np.diff(words.first)
        owner = np.repeat(np.arange(n), count)
        order = np.lexsort((words.hashes, owner))
        owner, hashes = owner[order], words.hashes[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        distinct = np.bincount(owner[new], minlength=n)
        raw = words.data[words.offsets[0] : words.offsets[-1]]
        shares = np.bincount(np.repeat(np.arange(n), size) * 256 + raw, minlength=n * 256).reshape(n, 256)[:, :128] / np.maximum(size, 1)[:, None]
        dense = np.column_stack([np.sqrt(shares), distinct / np.maximum(count, 1), np.log1p(count) / 10, count == 0])
        yield np.split(hashes[new], np.cumsum(distinct)[:-1]), dense.astype(np.float32)


@dataclass
class TextClassifier:
    """Logistic regression on the dense features and on telling words, one output for each label."""

    words: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    bias: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, hashes: list[np.ndarray], dense: np.ndarray, bad: np.ndarray, epochs: int = 25, seed: int = 0) -> TextClassifier:
        """Learn ``bad`` (a column for each label).

        Telling words occur in five texts or more, and in bad texts so much more often than chance allows
        (4.5 standard deviations) that a rare word can't qualify by luck.
        """
        count, outputs = len(dense), bad.shape[1]
        known, which = np.unique(np.concatenate(hashes), return_inverse=True)
        owner = np.repeat(np.arange(count), [len(h) for h in hashes])
        seen = np.bincount(which, minlength=len(known))
        telling = np.zeros(len(known), bool)
        for k in range(outputs):
            rate = bad[:, k].mean()
            in_bad = np.bincount(which, weights=bad[owner, k], minlength=len(known))
            telling |= (seen >= 5) & (in_bad - seen * rate > 4.5 * np.sqrt(seen * rate * (1 - rate) + 1e-9))
        place = np.cumsum(telling) - 1
        use = telling[which]
        owner, column = owner[use], place[which[use]]
        edge = np.searchsorted(owner, np.arange(count + 1))
        mean, scale = dense.mean(0), dense.std(0) + 1e-3
        x, rng = (dense - mean) / scale, np.random.default_rng(seed)
        w, v, b = np.zeros((int(telling.sum()), outputs)), np.zeros((x.shape[1], outputs)), np.zeros(outputs)
        past_w, past_v = np.full(w.shape, 1e-8), np.full(v.shape, 1e-8)
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(count), -(-count // 32)):
                cols = np.concatenate([column[edge[i] : edge[i + 1]] for i in rows])
                of = np.repeat(np.arange(len(rows)), edge[rows + 1] - edge[rows])
                z = x[rows] @ v + b
                np.add.at(z, of, w[cols])
                error = (sigmoid(z) - bad[rows]) / len(rows)
                step = np.zeros_like(w)
                np.add.at(step, cols, error[of])
                past_w += step**2
                w -= 0.1 * step / np.sqrt(past_w)
                step = x[rows].T @ error + 1e-4 * v
                past_v += step**2
                v -= 0.05 * step / np.sqrt(past_v)
                b -= 0.05 * error.sum(0)
        return cls(known[telling], w, v, b, mean, scale)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text deserves any of the labels."""
        out = [np.zeros(0)]
        for hashes, dense in text_features(texts):
            z = (dense - self.mean) / self.scale @ self.dense + self.bias
            if len(self.words):
                flat = np.concatenate(hashes)
                place = np.minimum(np.searchsorted(self.words, flat), len(self.words) - 1)
                hit = self.words[place] == flat
                np.add.at(z, np.repeat(np.arange(len(dense)), [len(h) for h in hashes])[hit], self.weights[place[hit]])
            out.append(1 - np.prod(1 - sigmoid(z), axis=1))
        return np.concatenate(out)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_classifier(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> TextClassifier | None:
    """Fit the text classifier on ``sample`` labelled documents, chosen by hash; ``None`` without any.

    Rows with a NULL id or label are left out, and of repeated ids one counts.  Only the features of the
    sample reach the driver.
    """
    names = list(AGAINST)
    known = labels.dropna(subset=["doc_id", *names]).groupBy("doc_id").agg(*[F.max(F.col(c) == v).cast("int").alias(c) for c, v in AGAINST.items()])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_other_work()
        for batch in batches:
            row = 0
            for hashes, dense in text_features(batch["text"]):
                part = batch.slice(row, len(dense))
                columns = [pa.array([h.tobytes() for h in hashes], pa.binary()), pa.array([d.tobytes() for d in dense], pa.binary())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns, *[part[c] for c in names]], ["doc_id", "hashes", "dense", *names])
                row += len(dense)

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .mapInArrow(features, "doc_id long, hashes binary, dense binary, quality int, toxic int").toPandas().sort_values(["doc_id", "hashes"])
    )
    if rows.empty:
        return None
    hashes = [np.frombuffer(h, np.uint64) for h in rows.hashes]
    return TextClassifier.fit(hashes, np.stack([np.frombuffer(d, np.float32) for d in rows.dense]), rows[names].to_numpy(float))


def site_rates(evidence: DataFrame, levels: Sequence[str]) -> DataFrame:
    """The rate of bad documents at each site, level by level, drawn towards the level above.

    ``evidence`` holds the ``levels`` and ``p``, a document's own probability.  A site's rate is a weighted
    mean of what its documents say and of its parent's rate.  The more documents it has, and the more
    sites of that level differ from their parents beyond chance, the more its own documents count.
    Returns the levels, ``rate`` and the ``overall`` rate.  NULL is a site like any other.
    """
    total = lineage_cut(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("bad")))
    n, bad = total.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    overall = min(max(bad / max(n, 1), 1e-6), 1 - 1e-6)
    rates = None
    for depth in range(1, len(levels) + 1):
        own = list(levels[:depth])
        sites = total.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if rates is None:
            sites = sites.withColumn("parent", F.lit(overall))
        else:
            sites = same_site(sites, rates.withColumnRenamed("rate", "parent"), own[:-1])
        chance = F.col("parent") * (1 - F.col("parent"))
        gap = F.pow(F.col("bad") / F.col("n") - F.col("parent"), 2)
        excess, weight = sites.agg(
            F.sum(F.col("n") * gap - chance), F.sum((F.col("n") - 1) * chance)
        ).first()
        spread = min(max(excess / weight, 0.0), 1.0) if weight else 0.0
        trust = F.col("n") * spread / (F.col("n") * spread + 1 - spread) if spread < 1 else F.lit(1.0)
        rates = sites.select(*own, (trust * F.col("bad") / F.col("n") + (1 - trust) * F.col("parent")).alias("rate"))
    return rates.withColumn("overall", F.lit(overall))


def same_site(left: DataFrame, right: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Left join on ``levels``, where NULL equals NULL."""
    right = right.withColumnsRenamed({c: f"__{c}" for c in levels})
    match = F.lit(True)
    for c in levels:
        match &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    return left.join(right, match, "left").drop(*[f"__{c}" for c in levels])


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def score_documents(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), sample: int = 8_000) -> DataFrame:
    """``docs`` with ``p_text``, ``site_rate`` and ``p_reject``.

    ``p_text`` is what the text says.  ``site_rate`` is the rate of bad documents at the document's host and
    section (``levels``, outermost first).  ``p_reject`` joins both: it moves the text's odds by the odds of the
    site against those of all documents.  Without labels nothing speaks against any document, and all are
    0.  NULL text is an empty text.  Columns of ``docs`` with these names are replaced.
    """
    small_batches(docs)
    docs = docs.drop("p_text", "site_rate", "p_reject")
    model = train_classifier(docs, labels, sample)
    if model is None:
        return docs.withColumns({c: F.lit(0.0) for c in ("p_text", "site_rate", "p_reject")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        forget_other_work()
        return pa.array(shared.value.predict(texts))

    scored = docs.withColumn("p_text", predict("text"))
    rates = site_rates(scored.select(*levels, F.col("p_text").alias("p")), levels)
    odds = log_odds(F.col("p_text")) + log_odds(F.col("site_rate")) - log_odds(F.col("__overall"))
    return (
        same_site(scored, rates.withColumnsRenamed({"rate": "site_rate", "overall": "__overall"}), levels)
        .withColumn("p_reject", 1 / (1 + F.exp(-odds))).drop("__overall")
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """``docs`` without those that are more likely bad than ``threshold``."""
    return score_documents(docs, labels, **options).where(F.col("p_reject") <= threshold).select(*docs.columns)
