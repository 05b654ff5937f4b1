"""A quality score from a sparse ensemble of rules over text statistics.

Small trees propose conjunctions of thresholds, a logistic regression with a
lasso penalty keeps a few of them, and the kept rules become one Spark column.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.toxicity import labelled_sample

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "#$%&*|@^~=+<>{}[]_/"


class Condition(NamedTuple):
    """``statistic <= limit``, or ``> limit`` when ``above``."""

    statistic: str
    above: bool
    limit: float


class Rule(NamedTuple):
    """Conditions that must all hold, and the weight they then add to the score."""

    conditions: tuple[Condition, ...]
    weight: float


def text_statistics(text: Column | str) -> dict[str, Column]:
    """Statistics of a whole text as columns; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, " "), F.split(text, "\n")

    def share(characters: str) -> Column:
        return 1 - F.length(F.translate(text, characters, "")) / size

    return {
        "characters": F.length(text).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "capital_share": share(CAPITALS),
        "symbol_share": share(SYMBOLS),
        "digit_share": share("0123456789"),
        "exclamation_share": share("!?"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.size(words) / F.size(lines),
    }


def grow_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, seed: int = 0) -> list[tuple[Condition, ...]]:
    """Distinct paths from the root of boosted regression trees, each fitted to a random half of the rows."""
    rng, rules = np.random.default_rng(seed), {}
    raw = np.zeros(len(y))

    def grow(rows: np.ndarray, path: tuple[Condition, ...], value: np.ndarray) -> None:
        if path:
            rules[path] = None
            raw[_holds(x, path, names)] += 0.1 * value[rows].mean()
        if len(path) == depth or len(rows) < 20:
            return
        best = (1e-9, 0, 0.0)
        for j in range(x.shape[1]):
            order = rows[np.argsort(x[rows, j], kind="stable")]
            v, t = x[order, j], np.cumsum(value[order])
            n = np.arange(1, len(order))
            gain = t[:-1] ** 2 / n + (t[-1] - t[:-1]) ** 2 / (len(order) - n) - t[-1] ** 2 / len(order)
            gain[(v[1:] == v[:-1]) | (n < 5) | (len(order) - n < 5)] = 0
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                best = (gain[i], j, float((v[i] + v[i + 1]) / 2))
        if best[0] > 1e-9:
            _, j, limit = best
            above = x[rows, j] > limit
            for side in (False, True):
                grow(rows[above == side], (*path, Condition(names[j], side, limit)), value)

    for _ in range(trees if len(y) > 20 else 0):
        rows = np.flatnonzero(rng.random(len(y)) < 0.5)
        grow(rows, (), y - 1 / (1 + np.exp(-raw)))
    return list(rules)


def _holds(x: np.ndarray, path: tuple[Condition, ...], names: list[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for c in path:
        out &= (x[:, names.index(c.statistic)] > c.limit) == c.above
    return out


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient steps; most weights become 0."""
    n = max(1, len(y))
    rate = 4 / max(1e-9, np.linalg.norm(np.column_stack([x, np.ones(len(x))]), 2) ** 2 / n) if x.size else 1.0
    weights, ahead, bias, ahead_bias, t = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0, 0.0, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y
        new = ahead - rate * (x.T @ error) / n
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias, t_new = ahead_bias - rate * error.sum() / n, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / t_new * (new - weights), new_bias + (t - 1) / t_new * (new_bias - bias)
        weights, bias, t = new, new_bias, t_new
    return weights, bias


class QualityRules(NamedTuple):
    """The fitted model: a bias and the kept rules."""

    bias: float
    rules: list[Rule]

    def score(self, statistics: dict[str, Column]) -> Column:
        """The score from 0 to 1 as a column over columns of statistics."""
        total = F.lit(self.bias)
        for rule in self.rules:
            holds = F.lit(True)
            for name, above, limit in rule.conditions:
                holds = holds & ((statistics[name] > limit) if above else (statistics[name] <= limit))
            total = total + F.when(holds, F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, penalty: float = 0.001, id_col: str = "doc_id", text_col: str = "text"
) -> QualityRules:
    """Fit the rules on at most ``per_class`` labelled texts of each class.

    ``labels`` holds ids and ``quality`` (0 or 1; other values are left out).
    Without labels the model scores every text 0.5.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels, "quality", per_class, id_col)
    statistics = text_statistics(text_col)
    rows = sample.select("id", "label", *(c.alias(k) for k, c in statistics.items())).toPandas().sort_values("id")
    names = list(statistics)
    x, y = rows[names].to_numpy(float), rows["label"].to_numpy(float)
    paths = grow_rules(x, y, names)
    held = np.column_stack([_holds(x, p, names) for p in paths]).astype(float) if paths else np.zeros((len(y), 0))
    weights, bias = lasso_logistic(held, y, penalty) if len(y) else (np.zeros(0), 0.0)
    return QualityRules(float(bias), [Rule(p, float(w)) for p, w in zip(paths, weights) if w])


def score_quality(docs: DataFrame, model: QualityRules, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row, from statistics of its whole text.

    Null texts score as empty ones, repeated rows one by one, and other columns
    are ignored.
    """
    statistics = docs.select(F.col(id_col).alias("id"), F.struct(*(c.alias(k) for k, c in text_statistics(text_col).items())).alias("s"))
    return statistics.select(F.col("id").alias(id_col), model.score({k: F.col(f"s.{k}") for k in text_statistics(text_col)}).alias("score"))
