"""Quality rules: exact text statistics and an isolation forest over them.

Fixed rules reject texts that are too short or repeat themselves.  For the
rest, an isolation forest says how unusual the statistics of a text are, and
the score from which a text is rejected is the one that best separates all
labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import per_text, settled
from hydrolens.llm.isolation_forest import IsolationForest

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FIT_ROWS = 5_000
SCORE_STEPS = 1_000

COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "n_capitals": "long", "n_marks": "long"}

# Letters a word, symbols a word, capitals a letter, marks a word: beyond these a
# value counts no more, so that a few extreme texts do not stretch the splits.
LARGEST = np.array([8, 0.5, 0.3, 0.6])


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(codes) < 4:
        return 0
    size = int(codes.max()) + 1
    pairs = np.unique(codes[:-2] * size + codes[1:-1], return_inverse=True)[1]
    _, run, times = np.unique(pairs * size + codes[2:], return_inverse=True, return_counts=True)
    again = times[run] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS``; a null text has none of anything."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    code: dict[bytes, int] = {}
    codes = np.array([code.setdefault(word, len(code)) for word in words], np.int64)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(codes),
            len(data) - len(data.translate(None, CAPITALS)), sum(map(text.count, "!?.,;:")))


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns of ``COUNTS``; columns of those names are replaced."""
    counts = per_text(lambda: text_counts, COUNTS)
    df = df.withColumn("_counts", counts(text))
    return df.withColumns({name: F.col("_counts")[name] for name in COUNTS}).drop("_counts")


def statistics(counts: np.ndarray) -> np.ndarray:
    """What the forest sees: rates that do not depend on a text's length."""
    words, chars, symbols, _, _, capitals, marks = counts.T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.minimum(np.column_stack([chars / words, symbols / words, capitals / chars, marks / words]), LARGEST)


def fails_base(n_words: str = "n_words", n_repeat_words: str = "n_repeat_words"):
    """Fixed rules: fewer than 50 words, or over half of the words in repeated runs of three."""
    return (F.col(n_words) < MIN_WORDS) | (
        100 * F.col(n_repeat_words) > MAX_REPEATED_PERCENT * F.col(n_words))


def fit_forest(documents: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """A forest of the statistics of at most ``FIT_ROWS`` labelled documents; None without any."""
    chosen = (labels.where("quality is not null").select(F.col("doc_id").alias("id")).distinct()
              .orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    rows = (with_counts(documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")))
            .where(~fails_base()).select("id", *COUNTS).dropDuplicates(["id"]).orderBy("id").toPandas())
    return IsolationForest(statistics(rows[list(COUNTS)].to_numpy())) if len(rows) else None


def best_limit(scored: DataFrame, labels: DataFrame) -> float:
    """The score that best separates labelled good from bad rows, over all that pass the fixed rules.

    Where several scores separate them equally, the middle one is taken.
    """
    step = F.floor(F.col("anomaly") * SCORE_STEPS).cast("int").alias("step")
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    found = (scored.where(~F.col("base_failed")).join(marked, "doc_id")
             .groupBy(step).agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
             .collect())
    good, bad = np.zeros(SCORE_STEPS + 2), np.zeros(SCORE_STEPS + 2)
    for row in found:
        good[row["step"] + 1], bad[row["step"] + 1] = row["good"], row["bad"]
    if not good.any() or not bad.any():
        return 1.0
    gain = good.cumsum() / good.sum() - bad.cumsum() / bad.sum()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return (best[0] + best[-1]) / 2 / SCORE_STEPS


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, anomaly, kept.

    Null and empty texts have no words and fail the fixed rules.  Without
    labelled rows the forest has no say and the fixed rules decide.
    """
    forest = fit_forest(documents, labels)
    counted = with_counts(documents.select("doc_id", "text")).drop("text").withColumn("base_failed", fails_base())

    @F.arrow_udf("double")
    def anomaly(*columns: pa.Array) -> pa.Array:
        counts = np.column_stack([column.to_numpy(zero_copy_only=False) for column in columns])
        return pa.array(forest.anomaly(statistics(counts)) if forest else np.zeros(len(counts)))

    scored = settled(counted.withColumn("anomaly", anomaly(*COUNTS)))
    limit = best_limit(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
