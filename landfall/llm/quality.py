"""Document quality: kernel ridge scores over text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over a few statistics of the whole
text.  Each partition sums its share of the normal equations, so the fit needs one pass and
a matrix of fixed size; scores of documents set aside for it are then made monotone by
isotonic regression.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import materialize

STATISTICS = ("upper", "digit", "exclamation", "symbol", "bar", "punctuation", "line_break",
              "repeated_word", "distinct_words", "word_length")
FEATURES = 128
RIDGE = 1e-3
#: Scores are counted in steps of this size before calibration, which bounds what is collected.
STEP = 0.002

_GROUPS = np.zeros((256, 7))
for _i, _chars in enumerate((range(65, 91), range(48, 58), b"!", b"#$%&*+<=>@\\^_`{}~", b"|", b",.;:?", b"\n")):
    _GROUPS[list(_chars), _i] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """Shares of character groups, repetition and word length; zeros for a text without words."""
    words = text.split() if text else []
    if not words:
        return np.zeros(len(STATISTICS))
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _GROUPS / len(data)
    repeated = sum(map(eq, words, words[1:])) / len(words)
    distinct = np.log1p(len(set(words))) / np.log1p(len(words))
    return np.array([*shares, repeated, distinct, min(len(text) / len(words), 40) / 40])


def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics, na_action=None)


def statistics(text: Column | str) -> Column:
    """The statistics of each text as an array of doubles."""
    return F.pandas_udf(_statistics, "array<double>")(text)


@dataclass(frozen=True)
class QualityModel:
    """What a score needs: the features' parameters, weights and calibration points."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.center) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(rows))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(rows), self.raw, self.calibrated)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, n, k = pools.pop()
            w, m, j = pools.pop()
            pools.append([(v * n + w * m) / (n + m), n + m, j + k])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _normal_equations(model: QualityModel, table: DataFrame) -> np.ndarray:
    """The matrix [features, label]'[features, label], summed over partitions."""
    size = FEATURES + 2
    upper = np.triu_indices(size)

    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = np.column_stack([model.features(np.vstack(batch["stats"])), batch["label"]])
                total += rows.T @ rows
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "v": total[upper]})

    sums = table.mapInPandas(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    matrix = np.zeros((size, size))
    matrix[sums["i"], sums["j"]] = matrix[sums["j"], sums["i"]] = sums["v"]
    return matrix


def fit(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on rows of ``stats`` (from :func:`statistics`) and ``label`` (0 or 1).

    A fifth of the rows, chosen by a hash of their statistics, serves the calibration alone.
    Rows with a null label are left out.  Without any labelled row every score is 0.5, with
    labels of one kind it is that label.
    """
    held = F.pmod(F.xxhash64("stats"), F.lit(5)) == 0
    table = materialize(labelled.where("label IS NOT NULL").select(
        "stats", F.col("label").cast("double").alias("label"), held.alias("calibrates")), "statistics")
    numbers = range(len(STATISTICS))
    sums = table.agg(F.count("*"), F.avg("label"), *[F.avg(F.col("stats")[i]) for i in numbers],
                     *[F.stddev_pop(F.col("stats")[i]) for i in numbers]).first()
    count, mean = sums[0], sums[1]
    random = np.random.default_rng(seed)
    draws = random.normal(size=(len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    constant = 0.5 if not count else mean
    if not count or mean in (0, 1):
        return QualityModel(np.zeros(len(draws)), np.ones(len(draws)), draws, phases, np.zeros(FEATURES + 1),
                            np.array([0.0]), np.array([constant]))
    center, spread = (np.array(x) for x in (sums[2 : 2 + len(draws)], sums[2 + len(draws) :]))
    blank = QualityModel(center, np.maximum(spread, 1e-4), draws, phases, np.zeros(FEATURES + 1),
                         np.zeros(1), np.zeros(1))
    sums = _normal_equations(blank, table.where("NOT calibrates"))
    penalty = np.diag([*np.full(FEATURES, RIDGE * count), 1e-9])
    model = QualityModel(blank.center, blank.scale, draws, phases,
                         np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1]), np.zeros(1), np.zeros(1))

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw_scores(np.vstack(stats)) if len(stats) else [], dtype=float)

    bins = table.where("calibrates").groupBy(
        F.round(F.least(F.greatest(raw("stats"), F.lit(-1.0)), F.lit(2.0)) / STEP).alias("bin")
    ).agg(F.avg("label").alias("label"), F.count("*").alias("n")).toPandas().sort_values("bin")
    if bins.empty:
        return QualityModel(blank.center, blank.scale, draws, phases, model.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return QualityModel(blank.center, blank.scale, draws, phases, model.weights,
                        bins["bin"].to_numpy() * STEP, isotonic(bins["label"].to_numpy(), bins["n"].to_numpy()))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The probability, 0 to 1, that a text is of good quality; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [text_statistics(x) for x in texts]
        return pd.Series(model.scores(np.vstack(rows)) if rows else [], dtype=float)

    return score(text)


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the labelled documents; only these, not the texts, are shuffled for the join."""
    return docs.select("doc_id", statistics("text").alias("stats")).join(
        labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label")), "doc_id")
