"""Quality classifier learned from trusted positives and unlabelled text.

Only good documents are marked reliably; everything else is a mixture of good and bad. The
classifier minimises the non-negative unbiased risk: the loss of calling unlabelled text bad, less
the share of it that good documents cause under the class prior, may not fall below zero. The
prior is estimated from the data with a first model.

Each text is read once and becomes a short vector of how it is written: shares of character
kinds, repetition of words and lines, and length. The model is fitted on a bounded sample of these
vectors; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import checkpoint_root
from corvid.tables import read_table

#: Rows used for fitting: at most this many positives and as many of the unlabelled rows.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
CHARACTER_KINDS = [b"#*$%&", b"<>{}[]=/\\", b"|", b"!", b"?", b".", b",;:", b"'\"-()", b"0123456789",
                   b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" ", b"\n", b"\t\r\x0b\x0c", bytes(range(128, 256))]
_KIND_OF = np.zeros((256, len(CHARACTER_KINDS)))
for _i, _kind in enumerate(CHARACTER_KINDS):
    _KIND_OF[list(_kind), _i] = 1


def style(text: str | None) -> np.ndarray:
    """Vector of how a text is written; null is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_OF / max(1, len(raw))
    repetition = [1 - len(set(words)) / n if words else 0, sum(a == b for a, b in zip(words, words[1:])) / n,
                  1 - len(set(lines)) / max(1, len(lines)) if lines else 0]
    shares = np.concatenate([shares, repetition])
    # The logarithm tells none from few, the share itself few from many.
    return np.concatenate([shares, np.log(shares + 1e-3), [np.log(n), np.log(max(1, len(raw)) / n), not words]])


def styles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, style)`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [style(t.as_py()).astype(np.float32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))], names=["doc_id", "style"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, style array<float>")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
             decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative positive-unlabelled risk."""
    weights = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = positive @ weights, unlabelled @ weights
        # Logistic loss: d/dz of log(1 + exp(-z)) for label 1 and of log(1 + exp(z)) for label 0.
        as_positive = positive.T @ (sigmoid(zp) - 1) / len(zp)
        as_negative = unlabelled.T @ sigmoid(zu) / len(zu) - prior * positive.T @ sigmoid(zp) / len(zp)
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = prior * as_positive + as_negative if negative_risk >= 0 else -as_negative
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled, from scores of both.

    Above any threshold, unlabelled text holds at least its good documents' part, so the least
    ratio of the two tails bounds the share; tails of under half the positives are too noisy.
    """
    cuts = np.quantile(positive, np.linspace(0.01, 0.5, 50))
    ratios = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.02, 0.98))


class QualityModel:
    """Scaling and weights; without positives or unlabelled rows every text scores one half."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray):
        width = len(style(""))
        self.centre, self.scale, self.weights, self.prior = np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5
        if len(positive) and len(unlabelled):
            both = np.concatenate([positive, unlabelled])
            self.centre, self.scale = both.mean(0), both.std(0) + 1e-3
            p, u = self._scaled(positive), self._scaled(unlabelled)
            first = fit_risk(p, u, 0.5)
            self.prior = estimated_prior(p @ first, u @ first)
            self.weights = fit_risk(p, u, self.prior)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.concatenate([scaled, np.ones((len(rows), 1))], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self._scaled(rows) @ self.weights)


def _sample(rows: DataFrame, limit: int) -> np.ndarray:
    picked = rows.orderBy(F.xxhash64("doc_id", "style")).limit(limit).select("style").toArrow()
    return np.array(picked.column(0).to_pylist(), float).reshape(picked.num_rows, len(style("")))


def scored(docs: DataFrame, trusted: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
           max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row.

    ``trusted`` has the ids of trusted positives in its first column; ``held_out`` is a condition
    on ``doc_id`` that keeps rows out of the fit. All other rows count as unlabelled. Null and
    empty texts are scored like others; repeated rows get equal scores.
    """
    checkpoint_root(docs.sparkSession)
    rows = styles(docs, id_col, text_col).withColumn("held_out", held_out).checkpoint()
    ids = trusted.select(F.col(trusted.columns[0]).alias("doc_id")).distinct()
    learn = rows.filter(~F.coalesce("held_out", F.lit(False)))
    model = QualityModel(_sample(learn.join(ids, "doc_id", "left_semi"), max_rows),
                         _sample(learn.join(ids, "doc_id", "left_anti"), max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().astype(float)
            scores = model.scores(flat.reshape(batch.num_rows, -1)) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(scores, pa.float64()),
                 pa.array((scores >= THRESHOLD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.select("doc_id", "style", "held_out").mapInArrow(
        run, f"doc_id {id_type}, held_out boolean, score double, predicted int")


def fold(id_col: str, folds: int):
    """A number below ``folds`` from the id alone; fold 0 is held out of learning."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return scored(read_table(spark, data_dir, "documents"), good, fold("doc_id", 5) == 0)
