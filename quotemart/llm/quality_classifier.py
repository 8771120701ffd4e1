"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal density over transformed statistics of the text. Its
covariance is shrunk towards the pooled variances, which keeps it invertible when
a statistic hardly varies within a class. A score compares the two densities by
their Mahalanobis distances, computed with the inverse Cholesky factors that the
fit stores. The fit needs one aggregation of sums and products per class.

Defined results: null and empty texts have statistics of zero and get a score;
labels other than 0 and 1, and null ones, are no training rows; if a class has
no training rows, every score is the share of label 1 (0.5 without any labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.quality_rules import text_measures

SHRINKAGE = 0.1


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``stats``, an array of transformed statistics of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    counted = text_measures(docs, text).withColumns(
        {
            "_upper": F.regexp_count(body, F.lit(r"\p{Lu}")),
            "_marks": F.regexp_count(body, F.lit(r"[!?|~^_=+\\/{}\[\]@]")),
            "_digits": F.regexp_count(body, F.lit("[0-9]")),
        }
    )
    words, lines, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    stats = [
        F.log1p("n_words"),
        F.least(F.col("word_chars") / words, F.lit(30)),
        F.log(F.col("n_symbols") / words + 0.01),
        F.log(F.col("_marks") / words + 0.01),
        F.log(F.col("_upper") / chars + 0.01),
        F.log(F.col("_digits") / chars + 0.01),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / lines),
        F.sqrt(F.col("n_stop_words") / words),
    ]
    return counted.withColumn("stats", F.array(*[s.cast("double") for s in stats])).select(*docs.columns, "stats")


@dataclass(frozen=True)
class Discriminant:
    """Per class the log prior less half the log determinant, the mean, and the inverse Cholesky factor."""

    constants: tuple[float, float]
    means: np.ndarray
    factors: np.ndarray
    share: float | None = None

    def score(self, stats: Column) -> Column:
        """Probability of label 1."""
        if self.share is not None:
            return F.lit(self.share)
        density = []
        for constant, mean, factor in zip(self.constants, self.means, self.factors):
            centred = [F.get(stats, F.lit(i)) - float(m) for i, m in enumerate(mean)]
            whitened = [sum((c * float(f) for c, f in zip(centred, row[: i + 1])), F.lit(0.0)) for i, row in enumerate(factor)]
            density.append(F.lit(float(constant)) - 0.5 * sum((w * w for w in whitened), F.lit(0.0)))
        # exp() of a large distance would leave the range of doubles.
        return 1 / (1 + F.exp(F.least(density[0] - density[1], F.lit(700.0))))


def fit(rows: DataFrame, label: str = "label", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on ``rows`` with ``stats`` and a label of 0 or 1."""
    rows = rows.where(F.col(label).isin(0, 1))
    first = rows.select(F.size("stats").alias("n")).first()
    if first is None:
        return Discriminant((0, 0), np.empty(0), np.empty(0), 0.5)
    d = first["n"]
    at = [F.get("stats", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = rows.groupBy(label).agg(F.count("*").alias("n"), F.array(*map(F.sum, at)).alias("s"), F.array(*[F.sum(at[i] * at[j]) for i, j in pairs]).alias("p"))
    by_class = {r[label]: r for r in sums.collect()}
    if len(by_class) < 2:
        return Discriminant((0, 0), np.empty(0), np.empty(0), float(next(iter(by_class))))
    counts, means, spreads = [], [], []
    for k in (0, 1):
        n, mean, second = by_class[k]["n"], np.array(by_class[k]["s"]) / by_class[k]["n"], np.zeros((d, d))
        for (i, j), p in zip(pairs, by_class[k]["p"]):
            second[i, j] = second[j, i] = p / n
        counts.append(n)
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
    total = sum(counts)
    pooled = np.diag(sum(n * np.diag(s) for n, s in zip(counts, spreads)) / total + 1e-6)
    lower = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in spreads]
    constants = tuple(float(np.log(n / total) - np.log(np.diag(low)).sum()) for n, low in zip(counts, lower))
    return Discriminant(constants, np.array(means), np.array([np.linalg.inv(low) for low in lower]))
