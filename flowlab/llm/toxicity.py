"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import learning_part, map_chunks, read_table, stored

NGRAM_SIZES = (4, 5, 6)
# Labelled texts that the classifier is fitted on at most, chosen by a hash of their id.
SAMPLE = 20_000
# n-grams that the classifier may use at most, the most telling ones first.
FEATURES = 4_000
# n-grams are told apart by this many hash values.
SLOTS = 1 << 22

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[0x41:0x5B] += np.uint64(32)
_FOLD[[*range(0x21), *range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def ngram_slots(text: str | None) -> np.ndarray:
    """The distinct slots of the n-grams of a text.

    A-Z count as lower case and every ASCII character but letters and digits as a
    space.  The text stands between two spaces, so word ends can be seen.
    """
    codes = _FOLD[np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass") + b" ", dtype=np.uint8)]
    out = []
    for size in NGRAM_SIZES:
        if len(codes) >= size:
            value = np.full(len(codes) - size + 1, size, dtype=np.uint64)
            for at in range(size):
                value *= np.uint64(0x100000001B3)
                value += codes[at:len(codes) - size + 1 + at]
            out.append((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS.bit_length() + 1))
    return np.concatenate([*out, np.zeros(0, dtype=np.uint64)]).astype(np.int64)


@dataclass
class ToxicityModel:
    """`weights` has a weight for every slot: the learnt coefficient times the log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        slots = ngram_slots(text)
        used = slots[self.weights[slots] != 0]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[np.unique(used)].sum(), -500, 500))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn to tell toxic texts from at most `sample` labelled ones.

    Rows without an id or label are ignored, and null texts count as empty.  With
    only one kind of label, or none, every text gets the share of toxic rows (0.5
    without rows) as its score.
    """
    labels = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labels), "id")
    texts = stored(texts.drop("id"), "toxicity-sample")
    kinds = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = kinds.get(0, 0), kinds.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), float(np.log((toxic + 0.5) / (clean + 0.5))))

    seen = map_chunks(texts, _count_slots, "slot int, toxic int, clean int").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1.0), (F.col("clean") + 0.5) / (clean + 1.0)
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = (seen.withColumn("ratio", F.log(p / q)).withColumn("certainty", F.abs("ratio") / spread)
               .where("certainty > 4").orderBy(F.desc("certainty"), "slot").limit(FEATURES)
               .select("slot", "ratio").toPandas())
    if not len(telling):
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), float(np.log(toxic / clean)))
    number = np.full(SLOTS, -1, dtype=np.int32)
    number[telling["slot"]] = np.arange(len(telling))
    rows = map_chunks(texts, _Features(texts.sparkSession.sparkContext.broadcast(number)),
                      "label int, features array<int>").toPandas()
    weights, bias = _fit_logistic(list(rows["features"]), rows["label"].to_numpy(dtype=float), telling["ratio"].to_numpy())
    by_slot = np.zeros(SLOTS, dtype=np.float32)
    by_slot[telling["slot"]] = weights
    return ToxicityModel(by_slot, bias)


def _count_slots(rows: dict[str, list]) -> dict[str, list]:
    """In how many toxic and clean texts of a chunk each n-gram occurs."""
    counts = []
    for label in (1, 0):
        slots = [np.unique(ngram_slots(t)) for t, own in zip(rows["text"], rows["label"]) if own == label]
        counts.append(np.bincount(np.concatenate([*slots, np.zeros(0, dtype=np.int64)]), minlength=SLOTS))
    used = np.flatnonzero(counts[0] + counts[1])
    return {"slot": used, "toxic": counts[0][used], "clean": counts[1][used]}


class _Features:
    def __init__(self, number):
        self.number = number

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        number = self.number.value
        found = [np.unique(number[ngram_slots(text)]) for text in rows["text"]]
        return {"label": rows["label"], "features": [f[f >= 0].tolist() for f in found]}


def _fit_logistic(features: list, labels: np.ndarray, ratios: np.ndarray, penalty: float = 0.1, steps: int = 3000):
    """Ridge logistic regression on binary features times their log-count ratio, by accelerated gradient steps.

    Returns the weight of each plain feature and the bias.
    """
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate([*features, np.zeros(0)]).astype(np.int64)
    value = ratios[column]
    n = len(labels)
    norm = np.bincount(row, value**2, minlength=n).max(initial=0) + 1
    rate = 4 / (norm + 4 * penalty / n)
    share = labels.mean()
    w, bias = np.zeros(len(ratios)), float(np.log(share / (1 - share)))
    ahead, ahead_bias = w, bias
    for step in range(steps):
        margin = ahead_bias + np.bincount(row, value * ahead[column], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        new = ahead - rate * (np.bincount(column, value * error[row], minlength=len(w)) + penalty * ahead) / n
        new_bias = ahead_bias - rate * error.mean()
        momentum = step / (step + 3)
        ahead, ahead_bias = new + momentum * (new - w), new_bias + momentum * (new_bias - bias)
        w, bias = new, new_bias
    return w * ratios, bias


class _Scorer:
    def __init__(self, model):
        self.model = model

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        return {"id": rows["id"], "score": [self.model.value.score(text) for text in rows["text"]]}


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (`id_col`, ``score``) per document, from its whole text; a null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scorer = _Scorer(docs.sparkSession.sparkContext.broadcast(model))
    return map_chunks(rows, scorer, "id long, score double").withColumnRenamed("id", id_col)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labelled ones is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(learning_part("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", (~learning_part("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
