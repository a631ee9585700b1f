"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by its words and by how it is written: trigrams of
character classes and words that repeat the one before.  A singular value
decomposition of labelled texts turns these counts into short vectors.  The
labelled vectors are sent to every task, which computes the cosine of each
document with all of them in blocks and lets the nearest vote, weighted by
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import HELD_OUT_FOLD, fold, per_text
from hydrolens.llm.shingles import word_hashes

# At most so many labelled texts are used; their vectors take FIT_ROWS * DIMENSIONS * 4 bytes.
FIT_ROWS = 4_000
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK = 1_024
GOOD = 0.7

# 0 lower case and letters beyond ASCII, 1 capitals, 2 digits, 3 spaces, 4 line ends,
# 5 sentence marks, 6 exclamation marks, 7 other signs.
_CLASS = np.full(256, 7, np.uint16)
_CLASS[[*range(97, 123), *range(128, 256)]] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[9, 32]] = 3
_CLASS[10] = 4
_CLASS[list(b".,;:'\"-()?")] = 5
_CLASS[33] = 6
STYLE_TERMS = 8 ** 3 + 2
WORD_BITS = 10
TERMS = STYLE_TERMS + (1 << WORD_BITS)


def term_counts(text: str | None) -> np.ndarray:
    """Counts of class trigrams, of words equal to the one before, of other words, and of words by their hash."""
    text = text or ""
    kinds = _CLASS[np.frombuffer(f"\n{text}\n\n".encode("utf-8", "replace"), np.uint8)]
    counts = np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=STYLE_TERMS)
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    counts[-2:] = repeats, len(words) - repeats
    buckets = (word_hashes(text) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return np.concatenate([counts, np.bincount(buckets, minlength=1 << WORD_BITS)]).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourModel:
    """Latent-semantic vectors of labelled texts and the projection that makes them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        weighted = self.weighted(counts)
        # The right singular vectors, largest value first, are the eigenvectors of the terms' products.
        self.projection = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :DIMENSIONS]
        self.labels = labels.astype(np.float32)
        self.vectors = self.embed(counts)

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        """Counts weighted by rarity; style and words weigh the same."""
        terms = np.sqrt(counts) * self.weight
        return np.hstack([unit(terms[:, :STYLE_TERMS]), unit(terms[:, STYLE_TERMS:])])

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(self.weighted(counts) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, weighted by cosine similarity."""
        cosine = self.embed(counts) @ self.vectors.T
        nearest = np.argpartition(-cosine, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6)
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit_neighbours(documents: DataFrame, labels: DataFrame) -> NeighbourModel | None:
    """A model of at most ``FIT_ROWS`` labelled texts outside the held-out fold; None without any.

    Of several texts with one ``doc_id`` the one with the least counts is learned, the same in each run.
    """
    chosen = (labels.where((fold(F.col("doc_id")) != HELD_OUT_FOLD) & F.col("quality").isNotNull())
              .groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS))
    terms = per_text(lambda: lambda text: (term_counts(text).tobytes(),), {"counts": "binary"})
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
            .select("id", terms("text")["counts"].alias("counts"), "quality")
            .groupBy("id", "quality").agg(F.min("counts").alias("counts")).orderBy("id").collect())
    if not rows:
        return None
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.float32).reshape(-1, TERMS)
    return NeighbourModel(counts, np.array([row["quality"] for row in rows]))


def quality_score(text: Column, model: NeighbourModel | None, documents: DataFrame) -> Column:
    """Scores from 0 to 1, higher for likelier good texts.

    Null and empty texts are scored as empty ones.  Without a model every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros(0)]
            for first in range(0, len(batch), BLOCK):
                block = batch[first:first + BLOCK]
                parts.append(shared.value.score(np.array([term_counts(t.as_py()) for t in block]))
                             if shared.value else np.full(len(block), 0.5))
            yield pa.array(np.concatenate(parts), pa.float64())

    return score(text)


def keep_good(documents: DataFrame, labels: DataFrame, limit: float = GOOD) -> DataFrame:
    """The documents, unchanged, that score ``limit`` or more."""
    score = quality_score(F.col("text"), fit_neighbours(documents, labels), documents)
    return documents.where(score >= limit)
