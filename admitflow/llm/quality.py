"""Quality scores from histogram gradient-boosted trees over document statistics.

Statistics describe a text's shape (lengths, character classes, repetition),
not its words. Training bins each statistic once and finds splits on gradient
histograms; the fitted trees are flat arrays, so scoring moves a whole batch of
documents down all levels with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import text_or_empty
from admitflow.session import ship_package

SAMPLE_ROWS = 20_000          # labelled documents the trees learn from, at most
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
LEAST_WEIGHT = 2.0            # smallest sum of second derivatives in a leaf
SHRINK = 1.0

# Byte classes whose shares are statistics; bytes from 128 up belong to non-ASCII letters.
CLASSES = ("upper", "lower", "digit", "space", "newline", "sentence", "symbol", "other")
_CLASS_OF = np.array([
    CLASSES.index("upper" if 65 <= b <= 90 else "lower" if 97 <= b <= 122 else "digit" if 48 <= b <= 57
                  else "newline" if b == 10 else "space" if b == 32 else "sentence" if chr(b) in ".,;:?'\"-()"
                  else "symbol" if 33 <= b < 127 else "other") for b in range(256)])


def statistics(text: str) -> list[float]:
    """Shape of a whole text; an empty text is all zeros."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * (len(CLASSES) + 9)
    shares = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=len(CLASSES)) / len(raw)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    closed = sum(line.rstrip()[-1:] in b".!?" for line in lines)
    return [*shares.tolist(), float(np.log1p(len(words))), float(lengths.mean()), float(lengths.std()),
            float(np.log1p(lengths.max())), float((lengths <= 3).mean()), len(set(words)) / len(words),
            len(set(lines)) / len(lines), closed / len(lines), float(np.log1p(len(words) / len(lines)))]


@dataclass
class Forest:
    """Trees as arrays: node i of a tree has children 2i+1 and 2i+2; all trees have one depth."""

    feature: np.ndarray       # trees x inner nodes
    limit: np.ndarray         # trees x inner nodes; values above it go right
    leaf: np.ndarray          # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Forest:
    """Boost depth-limited trees on logistic loss. One class only gives a constant score."""
    inner, features = (1 << DEPTH) - 1, x.shape[1]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    total = np.full(len(y), forest.start)
    columns = np.arange(features) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            first, count = (1 << level) - 1, 1 << level
            place = ((node - first) * features * BINS)[:, None] + columns + binned
            g, h = (np.bincount(place.ravel(), np.repeat(w, features), count * features * BINS)
                    .reshape(count, features, BINS).cumsum(axis=2) for w in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g ** 2 / (all_h + SHRINK))
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            for i, best in enumerate(gain.reshape(count, -1).argmax(axis=1)):
                feature, cut = divmod(int(best), BINS)
                if gain[i, feature, cut] > 1e-6 and cut < len(cuts[feature]):
                    forest.feature[t, first + i], forest.limit[t, first + i] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t][node]] > forest.limit[t][node])
        leaf = node - inner
        forest.leaf[t] = -RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SHRINK)
        total += forest.leaf[t][leaf]
    return forest


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Trees from the statistics of at most ``sample_rows`` labelled documents.

    ``labels``: doc_id and quality (0 or 1). Null labels are skipped; an id with
    several labels counts as good only if all are. Without usable labels every
    document scores one half.
    """
    ship_package(docs.sparkSession)
    usable = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select(F.col("doc_id").alias("_id"), "quality"))

    def describe(frames):
        for frame in frames:
            yield pd.DataFrame({"x": [statistics(t) for t in frame["text"]], "quality": frame["quality"]})

    rows = (docs.select(F.col(id_col).alias("_doc"), text_or_empty(text_col).alias("text"))
            .join(F.broadcast(usable), F.col("_doc") == F.col("_id")).select("text", "quality")
            .mapInPandas(describe, "x array<double>, quality int").toPandas())
    if rows.empty:
        return fit_forest(np.zeros((2, len(statistics("")))), np.array([0.0, 1.0]), trees=1)
    return fit_forest(np.array(rows["x"].to_list()), rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, forest: Forest, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality`` from 0 to 1; null texts score like empty ones.

    Repeated rows score alike, and an empty table stays empty. A column of ``docs``
    that is already named ``quality`` is replaced; select the others first to keep it.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.probability(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return docs.withColumn("quality", quality(text_or_empty(text_col)))
