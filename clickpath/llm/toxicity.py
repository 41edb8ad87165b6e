"""Toxic text, learnt from confirmed toxic documents and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled text holds toxic text too,
in a share given by the class prior, so the risk of calling it toxic is
corrected by what the confirmed documents contribute.  When the corrected part
turns negative, the model has begun to memorise, and the step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.folds import held_out

POSITIVE_ROWS = 4_000
UNLABELLED_ROWS = 12_000
MOST_FEATURES = 4_096
PREFIX_BYTES = (4, 5, 6)
# A feature counts if it is this likely to mean a toxic document, by Bayes'
# rule, and this many standard deviations commoner there than by chance.
LEAST_CHANCE = 0.7
LEAST_DEVIATION = 4.0

_PUNCTUATION = bytes.maketrans(b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~-", b" " * 31)


def features(text: str | None) -> set[bytes]:
    """The distinct words of a text and their beginnings, lower-cased.

    Words are marked by a closing blank.  Beginnings stand for word families,
    whose single forms may be too rare to learn.
    """
    words = set((text or "").encode("utf-8", "surrogatepass").lower().translate(_PUNCTUATION).split())
    found = {w + b" " for w in words}
    for n in PREFIX_BYTES:
        found.update([w[:n] for w in words if len(w) >= n])
    return found


def nnpu_weights(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05
) -> np.ndarray:
    """Weights of a logistic model, the last one its bias, by non-negative PU risk.

    The risk is ``prior * R_p(+) + max(0, R_u(-) - prior * R_p(-))`` with the
    logistic loss, minimised by Adam on all rows.
    """
    p = np.column_stack([positive, np.ones(len(positive))]).astype(np.float32)
    u = np.column_stack([unlabelled, np.ones(len(unlabelled))]).astype(np.float32)
    weights = np.zeros(p.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score_p, score_u = p @ weights, u @ weights
        chance_p, chance_u = (1 / (1 + np.exp(-np.clip(s, -30, 30))) for s in (score_p, score_u))
        missed = prior * (chance_p - 1) @ p / len(p)
        rest = chance_u @ u / len(u) - prior * chance_p @ p / len(p)
        risk = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
        slope = (missed + rest if risk >= 0 else -rest) + 1e-5 * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


class ToxicityModel:
    """Weights of the features whose presence tells toxic documents apart."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for text that is likelier toxic."""
        total = self.bias + sum(map(self.weights.__getitem__, features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on documents that ``held_out`` leaves for learning.

    Reads at most ``POSITIVE_ROWS`` documents labelled toxic and
    ``UNLABELLED_ROWS`` others with their labels unseen, both picked by hash.
    The class prior is the toxic share of the labelled learning rows.  Without
    any confirmed toxic document the model calls nothing toxic.
    """
    learn = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = learn.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    by_hash = F.xxhash64(F.lit("toxic"), "doc_id")
    toxic = learn.where("toxic = 1").select("doc_id").orderBy(by_hash).limit(POSITIVE_ROWS)
    other = docs.where(~held_out()).select("doc_id").orderBy(by_hash).limit(UNLABELLED_ROWS)
    picked = toxic.withColumn("confirmed", F.lit(True)).union(other.withColumn("confirmed", F.lit(False)))
    # At most POSITIVE_ROWS + UNLABELLED_ROWS ids, so that texts need not be shuffled.
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [list(features(t)) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "confirmed": part["confirmed"], "found": found})

    found = chosen.mapInPandas(extract, "doc_id long, confirmed boolean, found array<binary>")
    sizes = found.groupBy("confirmed").count().toPandas().set_index("confirmed")["count"].to_dict()
    if not sizes.get(True) or not 0 < prior < 1:
        return ToxicityModel({}, -30.0)
    share = lambda mark: F.count_if(F.col("confirmed") == mark) / sizes.get(mark, 1)
    expected = F.col("all") * sizes[True]
    beyond_chance = (F.col("toxic") * sizes[True] - expected) / F.sqrt(expected + 0.5)
    telling = (
        found.select("confirmed", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(share(True).alias("toxic"), share(False).alias("all"))
        .where((beyond_chance >= LEAST_DEVIATION) & (prior * F.col("toxic") >= LEAST_CHANCE * F.col("all")))
        .orderBy(F.desc(F.col("toxic") - F.col("all")), "feature")
        .limit(MOST_FEATURES)
        .select("feature")
        .toPandas()["feature"]
    )
    place = {bytes(f): i for i, f in enumerate(telling)}

    def locate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = [sorted(place[f] for f in features(t) & place.keys()) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "confirmed": part["confirmed"], "at": at})

    rows = chosen.mapInPandas(locate, "doc_id long, confirmed boolean, at array<int>").toPandas()
    rows = rows.sort_values(["doc_id", "confirmed"])
    present = np.zeros((len(rows), len(place)), np.float32)
    for row, at in enumerate(rows["at"]):
        present[row, np.asarray(at, int)] = 1
    confirmed = rows["confirmed"].to_numpy()
    weights = nnpu_weights(present[confirmed], present[~confirmed], prior)
    return ToxicityModel(dict(zip(place, weights[:-1].tolist())), float(weights[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from the whole text alone; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))
