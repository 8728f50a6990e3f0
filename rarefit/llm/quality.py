"""Quality of documents by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words", "word_length", "letters", "capitals", "digits", "marks", "odd_marks", "distinct_words",
    "top_word", "repeats_in_a_row", "distinct_lines", "line_length", "marked_words", "short_words",
)
_KINDS = {name: bytes(chars) for name, chars in {
    "capitals": range(65, 91), "digits": range(48, 58), "marks": b".,;:'\"!?()-", "odd_marks": b"#$%&*|<>{}[]\\^~=+@/_`",
}.items()}


def document_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text, transformed so that they spread evenly: logs
    of lengths, square roots of shares.  Null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words), len(raw)
    if not n:
        return [0.0] * len(FEATURES)
    of = {k: size - len(raw.translate(None, chars)) for k, chars in _KINDS.items()}
    solid = sum(map(len, words))
    counts = Counter(words)
    in_a_row = sum(map(operator.eq, words, islice(words, 1, None)))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    marked = sum(w[-1] in b"#$%&*|!" for w in words)
    share = lambda a, b: (a / b) ** 0.5 if b else 0.0
    return [
        np.log1p(n), np.log(solid / n), share(solid - of["digits"] - of["marks"] - of["odd_marks"], solid),
        share(of["capitals"], solid), share(of["digits"], solid), share(of["marks"], solid), share(of["odd_marks"], solid),
        share(len(counts), n), share(max(counts.values()) - 1, n), share(in_a_row, n),
        share(len(set(lines)), len(lines)), np.log1p(n / len(lines)), share(marked, n), share(sum(len(w) < 4 for w in words), n),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics ``x`` (array of double) of every row's whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "x": [document_statistics(t) for t in b["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor of the
    covariance and half its log determinant."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    half_log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1: the logistic function of the difference in log density."""
        log_density = [
            self.log_prior[c] - self.half_log_det[c] - 0.5 * (((x - self.mean[c]) @ self.whiten[c].T) ** 2).sum(axis=1) for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit_discriminant(rows: DataFrame, shrink: float = 0.1, pool: float = 0.1, floor: float = 1e-3) -> Discriminant:
    """Fit on all of ``rows`` (x, label 0 or 1; rows with another label are left out).

    Each class covariance is drawn towards the covariance of all rows by
    ``pool`` and towards its own mean variance by ``shrink``; ``floor`` is added to every variance.  Sums and
    products are gathered by Spark, so the driver sees one matrix per task and
    class.  A class without rows takes the mean and covariance of all rows.
    """
    size = len(FEATURES)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + size + size * size))
        for b in batches:
            x, label = np.array(b["x"].tolist(), float).reshape(-1, size), b["label"].to_numpy()
            for c in (0, 1):
                own = x[label == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame({"label": [0, 1], "v": list(total)})

    parts = rows.where("label in (0, 1)").select("x", "label").mapInPandas(sums, "label int, v array<double>")
    parts = parts.select("label", F.posexplode("v")).groupBy("label", "pos").agg(F.sum("col").alias("s")).collect()
    total = np.zeros((2, 1 + size + size * size))
    for r in parts:
        total[r["label"], r["pos"]] = r["s"]

    def moments(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(v[0], 1.0)
        mean = v[1 : 1 + size] / n
        return mean, v[1 + size :].reshape(size, size) / n - np.outer(mean, mean)

    mean_all, cov_all = moments(total.sum(axis=0))
    mean, whiten, half = [], [], []
    for c in (0, 1):
        m, cov = moments(total[c]) if total[c, 0] else (mean_all, cov_all)
        cov = (1 - pool) * cov + pool * cov_all
        cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + floor * np.eye(size)
        factor = np.linalg.cholesky(cov)
        mean.append(m)
        whiten.append(np.linalg.inv(factor))
        half.append(np.log(np.diag(factor)).sum())
    prior = np.log((total[:, 0] + 1) / (total[:, 0].sum() + 2))
    return Discriminant(prior, np.array(mean), np.array(whiten), np.array(half))


def score_quality(statistics: DataFrame, model: Discriminant, good_from: float = 0.3) -> DataFrame:
    """doc_id, score (probability of good quality) and predicted (1 from ``good_from``) for every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            score = model.score(np.array(b["x"].tolist(), float).reshape(-1, len(FEATURES)))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": score, "predicted": (score >= good_from).astype(np.int32)})

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInPandas(run, f"doc_id {kind}, score double, predicted int")


def labelled(statistics: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Statistics beside the labels that may be learned from."""
    known = labels.where(learn & F.col("label").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    return statistics.join(known, "doc_id").select("x", "label")
