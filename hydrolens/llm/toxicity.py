"""Severity of toxic language by cumulative-link ordinal regression.

Words are sparse features: the whole word and its first letters, so that other
endings of a stem count as well.  One weight vector serves all grades; ordered
thresholds on the weighted sum give the chance of each grade or a higher one,
and their sum is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import HELD_OUT_FOLD, fold, per_text
from hydrolens.llm.shingles import WORD_BYTE, mixed, word_hashes

# At most so many labelled texts of either kind are used.
FIT_ROWS = 3_000
FEATURE_BITS = 20
FEATURES = 1_000
STEMS = (4, 5)
GRADES = 3
# A feature counts if it is so many times and standard errors commoner in toxic
# texts; with few of these, as many errors as a word in a tenth of them can reach.
TIMES = 5
ERRORS = 6
COMMON = 0.1
STEPS = 1_000


def word_features(text: str | None) -> np.ndarray:
    """Feature numbers of every word: one for the word and one for each length of stem."""
    text = text or ""
    words = word_hashes(text)
    data = np.frombuffer(text.lower().encode("utf-8", "replace") + b" " * max(STEMS), np.uint8)
    is_word = WORD_BYTE[data]
    starts = np.flatnonzero(is_word & ~np.append(False, is_word[:-1]))
    found, stem, inside = [words], np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for at in range(max(STEMS)):
        inside &= is_word[starts + at]
        stem = stem * np.uint64(256) + np.where(inside, data[starts + at], 0)
        if at + 1 in STEMS:
            found.append(mixed(stem[inside] + np.uint64(at + 1 << 56)))
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class SeverityModel:
    """Weights shared by all grades and one ascending threshold for each grade above 0."""

    def __init__(self, features: list[np.ndarray], toxic: np.ndarray):
        counts = self._select(features, toxic)
        grade = self._grades(counts, toxic)
        counts = np.log1p(counts)
        rng = np.arange(len(grade))
        weight, threshold = np.zeros(counts.shape[1]), np.arange(GRADES) + 1.0
        mean, square = [np.zeros(len(weight)), np.zeros(GRADES)], [np.zeros(len(weight)), np.zeros(GRADES)]
        for step in range(1, STEPS + 1):
            # Chances that the grade is at most 0, 1, ...; a text's likelihood lies between two of them.
            ends = sigmoid(threshold - (counts @ weight)[:, None])
            ends = np.column_stack([np.zeros(len(grade)), ends, np.ones(len(grade))])
            low, high = ends[rng, grade], ends[rng, grade + 1]
            likely = np.maximum(high - low, 1e-9)
            to_weight = counts.T @ (1 - low - high) / len(grade) + 1e-5 * weight
            to_threshold = np.array([
                ((low * (1 - low) / likely)[grade == k + 1].sum() - (high * (1 - high) / likely)[grade == k].sum())
                for k in range(GRADES)]) / len(grade)
            # Adam: steps scaled by the running mean and size of each slope.
            for at, (value, slope) in enumerate(((weight, to_weight), (threshold, to_threshold))):
                mean[at] = 0.9 * mean[at] + 0.1 * slope
                square[at] = 0.99 * square[at] + 0.01 * slope ** 2
                value -= 0.1 * mean[at] / (1 - 0.9 ** step) / (np.sqrt(square[at] / (1 - 0.99 ** step)) + 1e-8)
            threshold.sort()
        self.weight = np.zeros(1 << FEATURE_BITS, np.float32)
        self.weight[self.chosen] = weight
        self.threshold = threshold

    def _select(self, features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """Keep the features found clearly more often in toxic texts; return their counts."""
        n = [max(int((toxic == kind).sum()), 1) for kind in (0, 1)]
        rate = [np.zeros(1 << FEATURE_BITS) for _ in n]
        for row, kind in zip(features, toxic):
            rate[kind][np.unique(row)] += 1 / n[kind]
        spread = np.sqrt((rate[0] + 1 / n[0]) / n[0] + (rate[1] + 1 / n[1]) / n[1])
        excess = (rate[1] - rate[0]) / spread
        self.chosen = np.argsort(-excess, kind="stable")[:FEATURES]
        clear = (excess > min(ERRORS, (n[1] * COMMON) ** 0.5)) & (rate[1] > TIMES * (rate[0] + 1 / n[0]))
        self.chosen = self.chosen[clear[self.chosen]]
        place = np.full(1 << FEATURE_BITS, -1)
        place[self.chosen] = np.arange(len(self.chosen))
        counts = np.zeros((len(features), len(self.chosen)))
        for at, row in enumerate(features):
            hit = place[row]
            np.add.at(counts[at], hit[hit >= 0], 1)
        return counts

    @staticmethod
    def _grades(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """0 for texts not labelled toxic; the others in equal parts by their number of telling words."""
        telling = counts.sum(axis=1)
        limits = np.quantile(telling[toxic == 1], np.arange(1, GRADES) / GRADES) if toxic.any() else []
        return np.where(toxic == 1, 1 + np.searchsorted(limits, telling, "right"), 0)

    def at_least(self, text: str | None) -> np.ndarray:
        """The chance of each grade above 0, or a higher one."""
        found = word_features(text)
        found = found[self.weight[found] != 0]
        features, times = np.unique(found, return_counts=True)
        return sigmoid(self.weight[features] @ np.log1p(times) - self.threshold)


def fit_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """A model of at most ``FIT_ROWS`` toxic and as many other texts outside the held-out fold.

    Labels say only toxic or not, so grades 1 to ``GRADES`` divide the toxic
    texts by how many telling words they have.  None without texts of both kinds.
    """
    known = (labels.where((fold(F.col("doc_id")) != HELD_OUT_FOLD) & F.col("toxic").isNotNull())
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic")))
    first = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS) for kind in (0, 1)]
    features = per_text(lambda: lambda text: (word_features(text).tobytes(),), {"found": "binary"})
    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(first[0].unionAll(first[1])), F.col("doc_id") == F.col("id"))
            .select("id", features("text")["found"].alias("found"), "toxic").dropDuplicates(["id"]).orderBy("id").collect())
    toxic = np.array([row["toxic"] for row in rows], int)
    if not 0 < toxic.sum() < len(toxic):
        return None
    return SeverityModel([np.frombuffer(row["found"], np.int32) for row in rows], toxic)


def score_toxicity(documents: DataFrame, model: SeverityModel | None) -> DataFrame:
    """Add severity (expected grade, 0 to ``GRADES``) and toxic (1 if a grade above 0 is likelier than not).

    Null and empty texts, and all texts without a model, have severity 0.
    Columns of those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double,toxic:int>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nothing = np.zeros(GRADES)
        for batch in batches:
            chances = [shared.value.at_least(t.as_py()) if shared.value and t.as_py() else nothing for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([float(c.sum()) for c in chances], pa.float64()),
                 pa.array([int(c[0] >= 0.5) for c in chances], pa.int32())], names=["severity", "toxic"])

    return documents.withColumn("_score", score("text")).withColumns(
        {name: F.col("_score")[name] for name in ("severity", "toxic")}).drop("_score")
