"""A quality classifier learned from trusted positives and unlabelled text alone.

No document has to be marked as bad. The risk on the negatives is that on the unlabelled corpus less
the positives' part of it, which needs the share of good documents, the *prior*. That difference is
kept from going negative, as it would when overfitting (Kiryo et al., 2017). The prior is estimated
from the whole corpus by best-bin estimation (Garg et al., 2021).
"""

import operator
from dataclasses import dataclass
from math import log, log1p
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.batches import to_list
from tocsin.llm.frames import TextFunction, as_utf8_bytes, map_texts

# The kinds of ASCII characters whose shares of a text are features. Two more kinds are all other
# ASCII characters, and everything beyond ASCII.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"-()",
)
FEATURES = len(CHARACTER_CLASSES) + 2 + 7

STEPS, BALANCED_STEPS = 300, 100
LEARNING_RATE, WEIGHT_DECAY = 0.05, 1e-3
SCORE_BINS = 200
# The chance that the prior's confidence bound fails.
PRIOR_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of the text statistics, and the estimated share of good documents."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def probability(self, features: Column) -> Column:
        """How likely a document with these features is good, as a plain expression."""
        terms = [features[n] * weight for n, weight in enumerate(self.weights)]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``features`` and ``score``, between 0 and 1. A null text scores like an empty one."""
        featured = with_features(docs, text_column)
        return featured.withColumn("score", self.probability(F.col("features")))


@dataclass(frozen=True)
class _Sample:
    features: np.ndarray
    half: np.ndarray

    def outside(self, half: bool) -> np.ndarray:
        """The rows of the other half, or all of them if that has none."""
        others = self.features[self.half != half]
        return others if len(others) else self.features


def with_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``features``: the mix of characters, the lengths and the repetition of the whole text."""
    return map_texts(
        docs,
        as_utf8_bytes(text_column),
        _make_feature_extractor,
        "features array<float>",
    )


def fit_quality_model(
    featured: DataFrame, is_trusted: Column, sample_rows: int = 20_000
) -> QualityModel:
    """Learn from a stored result of :func:`with_features`, all of which counts as unlabelled.

    The rows where ``is_trusted`` is true are also the positives. The weights are fitted on at most
    ``sample_rows`` rows of either kind, chosen by a hash of the row; the prior counts every row,
    repeated ones again. Without positives or without rows, every text scores one half.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    rows = featured.select(
        "features",
        F.coalesce(is_trusted, F.lit(False)).alias("is_trusted"),
        (row_hash / 2.0**64 + 0.5).alias("draw"),
        (row_hash % 2 == 0).alias("half"),
    )
    n_trusted, n_all = rows.agg(F.count_if("is_trusted"), F.count("*")).first()
    if not n_trusted:
        return QualityModel((0.0,) * FEATURES, 0.0, 0.5)
    samples = [
        _sample(rows.where("is_trusted"), n_trusted, sample_rows),
        _sample(rows, n_all, sample_rows),
    ]
    positives, unlabelled = (sample.features for sample in samples)
    return minimize_risk(positives, unlabelled, _estimate_prior(rows, samples))


def minimize_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimize the non-negative unbiased sigmoid risk by Adam, on standardized features.

    The first steps take the prior to be one half, which weighs both classes alike and keeps the
    bounded loss from settling on the larger class for everything.
    """
    mean = unlabelled.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 0.01)
    good, mixed = (
        np.insert((x - mean) / scale, 0, 1, axis=1) for x in (positives, unlabelled)
    )
    theta, momentum, energy = np.zeros((3, good.shape[1]))
    for step in range(1, STEPS + 1):
        share = 0.5 if step <= BALANCED_STEPS else prior
        on_positives = share * _loss_and_gradient(good, theta, 1)
        on_negatives = _loss_and_gradient(
            mixed, theta, -1
        ) - share * _loss_and_gradient(good, theta, -1)
        gradient = (
            on_positives + on_negatives if on_negatives[0] >= 0 else -on_negatives
        )[1:]
        gradient[1:] += WEIGHT_DECAY * theta[1:]
        momentum += 0.1 * (gradient - momentum)
        energy += 0.01 * (gradient**2 - energy)
        pace = LEARNING_RATE * min(1, 2 - 2 * step / STEPS) / (1 - 0.9**step)
        theta -= pace * momentum / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    weights = theta[1:] / scale
    return QualityModel(
        tuple(weights.tolist()), float(theta[0] - weights @ mean), prior
    )


def best_bin_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives, from how many rows of either kind have each score, best first.

    Above any score, the corpus holds at least the prior times the positives' share of rows, and
    exactly that where it is pure. The score is chosen by an upper confidence bound on that ratio.
    """
    slack = sum(
        np.sqrt(log(4 / PRIOR_RISK) / (2 * n.sum())) for n in (trusted, unlabelled)
    )
    good, mixed = (np.cumsum(n) / n.sum() for n in (trusted, unlabelled))
    good, mixed = good[good > 0], mixed[good > 0]
    best = np.argmin((mixed + slack) / good)
    return float(min(mixed[best] / good[best], 1))


def _loss_and_gradient(rows: np.ndarray, theta: np.ndarray, label: int) -> np.ndarray:
    """The mean sigmoid loss of calling all ``rows`` by ``label``, followed by its gradient."""
    losses = 0.5 - 0.5 * np.tanh(label * (rows @ theta) / 2)
    return np.append(losses.sum(), label * (losses * (losses - 1)) @ rows) / len(rows)


def _sample(rows: DataFrame, count: int, limit: int) -> _Sample:
    """The features of the ``limit`` rows with the lowest draws; few others leave their task."""
    likely = rows.where(F.col("draw") <= 2 * limit / count)
    drawn = (rows if likely.isEmpty() else likely).orderBy("draw").limit(limit)
    features, half = drawn.select("features", "half").toArrow().columns
    matrix = features.combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return _Sample(matrix.astype(np.float64), half.to_numpy())


def _estimate_prior(rows: DataFrame, samples: list[_Sample]) -> float:
    """Rank each half of the corpus by a model of the other half, fitted under even odds."""
    first, second = (
        minimize_risk(*[sample.outside(half) for sample in samples], prior=0.5)
        for half in (True, False)
    )
    features = F.col("features")
    score = F.when(F.col("half"), first.probability(features)).otherwise(
        second.probability(features)
    )
    score_bin = F.floor(score * SCORE_BINS)
    counts = (
        rows.groupBy(score_bin).agg(F.count_if("is_trusted"), F.count("*")).collect()
    )
    _, trusted, unlabelled = np.array(sorted(counts, reverse=True)).T
    return best_bin_prior(trusted, unlabelled)


def _make_feature_extractor() -> TextFunction:
    kind_of = np.repeat([len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 1], 128)
    for kind, characters in enumerate(CHARACTER_CLASSES):
        kind_of[list(characters.encode())] = kind
    compress = zstandard.ZstdCompressor(level=1).compress

    def measure(text: bytes) -> list[float]:
        words = text.split() or [b""]
        lines = text.splitlines() or [b""]
        kinds = np.bincount(
            kind_of, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        )
        return [
            *np.sqrt(kinds / max(len(text), 1)).tolist(),
            log(len(words)),
            log1p(len(text) / len(words)),
            log1p(len(words) / len(lines)),
            1 - len(set(words)) / len(words),
            1 - len(set(lines)) / len(lines),
            sum(map(operator.eq, words, words[1:])) / len(words),
            min(len(compress(text)) / max(len(text), 1), 1),
        ]

    return lambda texts: [[measure(text) for text in to_list(texts)]]
