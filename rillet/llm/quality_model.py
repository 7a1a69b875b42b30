"""A quality score for whole documents, learned from labelled ones.

Each text becomes a short vector of statistics: lengths, shares of character
classes, repetition and variety.  Random Fourier features approximate a Gaussian
kernel over these statistics, so a linear model in them can bend.  Its ridge
solution needs only sums over the training rows, which every partition takes for
itself and Spark adds up.  Raw scores are then calibrated: over a fifth of the
labelled rows that the ridge never saw, isotonic regression turns them into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import only, stored, text_or_empty
from rillet.llm.fertility import SYMBOLS, repeated_lines, repeated_words
from rillet.sources.tables import read_table

STATISTICS = 18
FEATURES = 256
WIDTH = 4.0
RIDGE = 1e-3
SCORE_BINS = 400
SEED = 7


def statistics(text: str) -> list[float]:
    """Figures of one whole text; an empty text has zeros."""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = text.encode().split()
    if not words:
        return [0.0] * STATISTICS
    n, size, chars = len(words), len(raw), np.bincount(raw, minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    shares = chars[chars > 0] / size
    starts = np.sort(np.fromiter(map(hash, words), np.int64, n))
    borders = np.flatnonzero(starts[1:] != starts[:-1]) + 1
    counts = np.diff(borders, prepend=0, append=n)
    lines = text.count("\n") + 1
    return [
        np.log1p(n),
        float(lengths.mean()),
        float(lengths.std()),
        np.log1p(int(lengths.max())),
        float(chars[65:91].sum() / size),
        float(chars[97:123].sum() / size),
        float(chars[48:58].sum() / size),
        float(chars[128:].sum() / size),
        sum(map(text.count, SYMBOLS)) / n,
        float((chars[33] + chars[63]) / n),
        float((chars[44] + chars[46]) / n),
        float(-(shares * np.log2(shares)).sum()),
        len(counts) / n,
        float(counts.max() / n),
        float((counts * np.log2(counts)).sum() / n / max(1.0, np.log2(n))),
        repeated_words(words) / n,
        repeated_lines(text) / lines,
        np.log1p(n / lines),
    ]


def with_statistics(docs: DataFrame, text: str = "text", to: str = "statistics") -> DataFrame:
    """Add array column ``to`` with the statistics of each whole text (null: those of an empty text)."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn(to, measure(text_or_empty(F.col(f"`{text}`"))))


@dataclass(frozen=True)
class QualityModel:
    """Everything that a score needs; a few hundred kilobytes at any corpus size."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier(rows, self.mean, self.spread) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.raw_scores, self.probabilities)


def fourier(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, with a constant in front."""
    random = np.random.default_rng(SEED)
    directions = random.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / spread, -8, 8)
    return np.hstack([np.ones((len(rows), 1)), np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases)])


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), float).reshape(-1, STATISTICS)


def normal_equations(labelled: DataFrame, mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times label over (statistics, label).

    Each partition sums its rows first; Spark then adds the partial sums of each
    matrix row, so the driver gets one matrix whatever the number of rows.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = fourier(_matrix(batch["statistics"]), mean, spread)
            total += x.T @ np.hstack([x, batch["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"at": np.arange(FEATURES + 1), "sums": list(total)})

    partial = labelled.select("statistics", "label").mapInPandas(sums, "at int, sums array<double>")
    cells = partial.select("at", F.posexplode("sums").alias("column", "value")).groupBy("at", "column").agg(F.sum("value").alias("value"))
    table = cells.toPandas()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total[table["at"], table["column"]] = table["value"]
    return total[:, :-1], total[:, -1]


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train(labelled: DataFrame) -> QualityModel:
    """Fit ridge weights and calibration on rows (statistics, label 0 or 1, calibrate boolean).

    Without labelled rows every score is 0.5.
    """
    moments = labelled.select(
        [F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(STATISTICS)]
        + [F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(STATISTICS)]
    ).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(STATISTICS)])
    spread = np.array([moments[f"s{i}"] or 0.0 for i in range(STATISTICS)])
    spread[spread < 1e-9] = 1.0
    products, answers = normal_equations(labelled.where("NOT calibrate"), mean, spread)
    if not products[0, 0]:
        products, answers = normal_equations(labelled, mean, spread)
    if not products[0, 0]:
        return QualityModel(mean, spread, np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    penalty = RIDGE * products[0, 0] * np.eye(FEATURES + 1) / FEATURES
    penalty[0, 0] = 0.0
    weights = np.linalg.solve(products + penalty, answers)
    return calibrated(labelled, QualityModel(mean, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0])))


def calibrated(labelled: DataFrame, model: QualityModel) -> QualityModel:
    """The model with isotonic probabilities from the rows marked ``calibrate``, summed in score bins."""

    @F.pandas_udf("double")
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(model.raw(_matrix(rows)))

    scored = labelled.where("calibrate").withColumn("raw", raw("statistics"))
    width = 2.0 / SCORE_BINS
    bins = (
        scored.groupBy(F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), F.col("raw"))) / width).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("share"), F.count("*").alias("rows"))
        .orderBy("bin")
        .toPandas()
    )
    if bins.empty:
        return model
    smooth = isotonic(bins["share"].to_numpy(float), bins["rows"].to_numpy(float))
    # One value for each pooled block, at its mean score; lines between them keep the order of scores.
    block = np.concatenate([[0], np.cumsum(np.diff(smooth) > 0)])
    weight = np.bincount(block, bins["rows"])
    at = np.bincount(block, bins["rows"] * bins["raw"]) / weight
    value = np.bincount(block, smooth * bins["rows"]) / weight
    at = np.concatenate([[min(at[0], 0.0) - 1], at, [max(at[-1], 1.0) + 1]])
    value = np.concatenate([[0.0], value, [1.0]])
    return QualityModel(model.mean, model.spread, model.weights, at, value)


def with_scores(measured: DataFrame, model: QualityModel, to: str = "score") -> DataFrame:
    """Add column ``to``, the probability that a document with these ``statistics`` is good."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(_matrix(rows)))

    return measured.withColumn(to, score("statistics"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; one fifth of the ids is held out from learning."""
    docs = only(read_table(spark, folder, "documents"), ["doc_id", "text"])
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    measured = stored(with_statistics(docs).drop("text").withColumn("fold", F.coalesce(fold, F.lit(0))), "statistics")
    labels = only(read_table(spark, folder, "labels"), ["doc_id", "quality"]).where("quality IS NOT NULL").distinct()
    learned = measured.where("fold <> 0").join(labels, "doc_id")
    learned = stored(learned.select("statistics", F.col("quality").alias("label"), (F.col("fold") == 4).alias("calibrate")), "labelled")
    scored = with_scores(measured, train(learned))
    return scored.select(
        "doc_id", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
