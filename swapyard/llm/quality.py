"""Document quality: a text classifier and its site's record, combined."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.llm.storage import stored

#: Labelled documents that the text classifier is fitted on, at most.
SAMPLE = 20_000
#: Documents' worth of weight that a site's parent has in its posterior.
STRENGTH = 20.0
FEATURES = ("capitals", "symbols", "bars", "digits", "distinct", "repeated", "word_length", "size")
KINDS = np.zeros((256, 4))
KINDS[65:91, 0] = 1
KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?|"], 1] = 1
KINDS[ord("|"), 2] = 1
KINDS[48:58, 3] = 1


def features(text: bytes) -> list[float]:
    """Shape of a UTF-8 text, whatever its language: square roots of the
    shares of ASCII capitals, symbols, bars and digits, distinct and repeated
    words, mean word length and size."""
    own = text.split()
    if not own:
        return [0.0] * len(FEATURES)
    shares = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS / len(text))
    repeated = sum(map(bytes.__eq__, own, own[1:])) / len(own)
    # Longer texts repeat more words by nature, so the count is set against a slower growth.
    distinct = len(set(own)) / len(own) ** 0.75
    return [*shares.tolist(), distinct, repeated, min(len(text) / len(own), 50.0) / 10, float(np.log1p(len(own))) / 10]


def with_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Replace the text by its ``features``."""
    others = [c for c in docs.columns if c != text_col]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = pa.array([features(text or b"") for text in part.column(len(others)).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=[*others, "features"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.select(*others, F.col(text_col).cast("binary")).mapInArrow(batches, kinds + "features array<double>")


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1e-5, steps: int = 30) -> list[float]:
    """Weights, the intercept last, of a ridge logistic regression by
    Newton's method.  Without rows all are 0."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), ridge * max(len(x), 1) * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6 * max(len(x), 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (good - p) - penalty @ weights)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights.tolist()


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = SAMPLE) -> list[float]:
    """Fit the text classifier on at most ``sample`` labelled documents,
    chosen by a hash of their id."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("double").alias("_good"))
    chosen = known.orderBy(F.xxhash64(id_col), "_good").limit(sample)
    rows = with_features(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col).select("_good", "features").limit(2 * sample).collect()
    x = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    return fit_logistic(x, np.array([float(row["_good"] > 0) for row in rows]))


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Posterior share of good documents for every ``host`` and ``path``,
    from the classifier's ``p`` of all their documents.

    A host's share is drawn toward the share of the whole corpus, a path's
    toward its host's, each as if the parent had added ``strength``
    documents: a site with few documents stays near its parent.  Counts and
    sums are aggregated in parts before they move, so a host with most of
    the corpus costs no more than others.
    """
    # Written, so that the texts are not scored again for each later step.
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    prior = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5
    host = (F.col("host_good") + strength * prior) / (F.col("host_n") + strength)
    hosts = hosts.select(F.col("host").alias("_host"), host.alias("host_share"))
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select(
        "host", "path", "n", "host_share", ((F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)).alias("share"), F.lit(prior).alias("prior")
    )


def quality(
    docs: DataFrame, labels: DataFrame, host_col: str = "host", path_col: str = "path", id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", threshold: float = 0.5, strength: float = STRENGTH, sample: int = SAMPLE,
) -> DataFrame:
    """``docs`` with ``text_score`` (the classifier's probability that the
    document is good), ``site_share`` (posterior of its host and path),
    ``score`` (both combined: the odds of the text, times the odds of the
    site over those of the corpus) and ``good`` (``score`` reaches
    ``threshold``).

    Null and empty texts are scored by their shape like any other; documents
    with a null host or path form a site of their own; repeated rows are
    scored alike; without labels every text scores 0.5.  ``docs`` may have
    any further columns except the four that are added.
    """
    weights = fit(docs, labels, id_col, text_col, label_col, sample)
    return apply(docs, weights, host_col, path_col, text_col, threshold, strength)


def probability(text: bytes, weights: list[float]) -> float:
    z = float(np.dot(features(text), weights[:-1]) + weights[-1])
    return 1 / (1 + float(np.exp(-min(max(z, -12.0), 12.0))))


def apply(docs: DataFrame, weights: list[float], host_col: str, path_col: str, text_col: str, threshold: float, strength: float) -> DataFrame:
    """Score all documents with a fitted text classifier."""

    @F.pandas_udf("double")
    def text_score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: probability(text or b"", weights), na_action=None).astype("float64")

    p = text_score(F.col(text_col).cast("binary"))
    sites = site_posteriors(docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), p.alias("p")), strength)
    # Written first, so that its real size decides whether it is broadcast.
    sites = stored(sites.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("share").alias("site_share"), F.col("prior").alias("_prior")), "sites")
    same = F.col(host_col).eqNullSafe(F.col("_host")) & F.col(path_col).eqNullSafe(F.col("_path"))
    odds = logit(F.col("text_score")) + logit(F.col("site_share")) - logit(F.col("_prior"))
    scored = docs.withColumn("text_score", p).join(sites, same).withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("good", F.col("score") >= threshold).drop("_host", "_path", "_prior")
