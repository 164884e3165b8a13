"""Document quality by Bradley-Terry pairwise ranking.

In the Bradley-Terry model the chance that one document is preferred to another is the
logistic function of the difference of their scores. With a linear score this is a logistic
regression without intercept on feature differences, fitted here on pairs of a document
marked good and one marked bad. The model only ranks; a quantile of the scores then separates
good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.common import stored

#: Byte classes whose shares of a text are features: single ASCII signs, digits, capitals, small letters, white space, other bytes.
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Labelled documents that a model is fitted on at most, taken in hash order of doc_id.
FIT_ROWS = 20_000
PAIRS = 60_000
SEED = 42


def _byte_classes() -> np.ndarray:
    table = np.zeros((256, len(SIGNS) + 5))
    for i, sign in enumerate(SIGNS):
        table[sign, i] = 1
    for column, low, high in ((-5, 48, 58), (-4, 65, 91), (-3, 97, 123), (-2, 9, 14), (-1, 128, 256)):
        table[low:high, column] = 1
    table[32, -2] = 1
    return table


_CLASSES = _byte_classes()
FEATURES = _CLASSES.shape[1] + 5


def text_features(text: bytes) -> np.ndarray:
    """Shares of byte classes, length, word length, and how much of the text repeats itself, of the whole text."""
    size = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / size
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    more = [
        np.log1p(len(text)) / 10,
        min(size / n_words, 50) / 10,
        len(set(words)) / n_words,
        len(set(lines)) / n_lines,
        min(n_words / n_lines, 100) / 50,
    ]
    return np.concatenate((np.sqrt(shares), more))


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows = [text_features(text.as_py()).astype(np.float32) for text in texts]
    flat = np.concatenate(rows) if rows else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * FEATURES, pa.int32()), pa.array(flat))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) for every row. Null counts as the empty text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _feature_lists(batch.column(1))], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _text_bytes().alias("text")).mapInArrow(each, f"doc_id {kind}, features array<float>")


@dataclass(frozen=True)
class Ranking:
    """Weights of the linear score and the score that separates good from bad."""

    weights: list[float]
    threshold: float

    def score(self, values: Column) -> Column:
        """0 to 1; at least 0.5 for the documents ranked above the threshold."""
        weights = F.array(*[F.lit(w) for w in self.weights])
        utility = F.aggregate(F.zip_with(values, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(self.threshold - utility))


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3) -> np.ndarray:
    """Weights that make each good row outscore the bad row it is paired with, by Newton steps on the logistic loss."""
    draw = np.random.default_rng(SEED)
    x = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        miss = 1 / (1 + np.exp(np.clip(x @ weights, -500, 500)))
        slope = x.T @ miss / len(x) - ridge * weights
        curve = (x * (miss * (1 - miss))[:, None]).T @ x / len(x) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_ranking(scored: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Ranking:
    """Fit the ranking on at most ``fit_rows`` labelled documents and set the threshold.

    ``scored`` has doc_id and features, ``labels`` doc_id and quality (1 good, 0 bad; rows with
    null are not used). The threshold is the score quantile at the share of bad documents
    among the labelled ones. With labels of one kind only, every document gets that label.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    rows = (
        scored.join(known, "doc_id")
        .select("features", "label", F.xxhash64("doc_id", "features").alias("order"))
        .orderBy("order").limit(fit_rows).collect()
    )
    x = np.array([row["features"] for row in rows], np.float64).reshape(-1, FEATURES)
    good = np.array([row["label"] for row in rows], bool)
    if not good.any() or good.all():
        return Ranking([0.0] * FEATURES, 1.0 if len(good) and not good.any() else -1.0)
    weights = fit_pairs(x[good], x[~good])
    return Ranking(weights.tolist(), float(np.quantile(x @ weights, 1 - good.mean())))


def score_documents(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score the whole text of every document, having learned from ``labels``.

    Returns doc_id, score (0 to 1) and predicted (1 if the score is at least 0.5) for each row of
    ``docs``; null counts as the empty text and is scored too. Only the text is an input of a
    score. Without labels every document scores above 0.5.
    """
    found = stored(features(docs))
    score = learn_ranking(found, labels, fit_rows).score(F.col("features"))
    return found.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows whose own texts are predicted to be good, with all their columns."""
    labelled = docs.join(labels.where("quality in (0, 1)").select("doc_id"), "doc_id", "left_semi")
    ranking = learn_ranking(features(labelled), labels)
    found = F.arrow_udf(_feature_lists, "array<float>")(_text_bytes())
    return docs.where(ranking.score(found) >= 0.5)
