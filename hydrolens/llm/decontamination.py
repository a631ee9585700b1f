"""Benchmark passages inside documents: size-partitioned MinHash containment search.

Test items are grouped by size in powers of two.  For each size class a
document is cut into overlapping windows about twice as long as its items, so
that a contained item fills a fixed share of some window however long the
document is.  Windows and items that agree in any MinHash value are candidates,
and a candidate counts if the document holds enough of the item's exact
five-word shingles.  A shorter item is one shingle of all its words, looked up
among the document's shingles of that width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.shingles import distinct, shingle_hashes, word_hashes

WIDTH = 5
# An item held to 0.8 fills a quarter of its window or more (Jaccard), so that all
# of 32 independent values differ with a chance of at most 0.75 ** 32, one in 10,000.
SIGNATURE = 32
BLOCK_CHARS = 32_000_000

LEAKS = "array<struct<item_id:long,containment:double>>"
_LEAK = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
_FACTORS = (np.random.default_rng(11).integers(1, 1 << 32, SIGNATURE, dtype=np.uint32) | 1)[:, None]


def min_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """MinHash values (one row per hash function) of successive runs of ``length`` shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    short = np.append(short, np.repeat(short[-1:], -len(short) % length))
    by_place = np.ascontiguousarray(short.reshape(-1, length).T)
    lowest = _FACTORS * by_place[0]
    for row in by_place[1:]:
        np.minimum(lowest, _FACTORS * row, out=lowest)
    return lowest


class ItemIndex:
    """Test items by size class, with their MinHash values and exact shingles."""

    def __init__(self, items: list[tuple[int, str | None]], threshold: float):
        self.threshold = threshold
        self.ids, self.sets = [], []
        by_class: dict[int, list[int]] = {}
        short: dict[int, list[tuple[int, np.uint64]]] = {}
        for item_id, text in items:
            words = word_hashes(text or "")
            if len(words) >= WIDTH:
                self.ids.append(item_id)
                self.sets.append(distinct(shingle_hashes(words, WIDTH)))
                length = 1 << (len(words) - WIDTH + 1).bit_length()
                by_class.setdefault(length, []).append(len(self.ids) - 1)
            elif len(words):
                short.setdefault(len(words), []).append((item_id, shingle_hashes(words, len(words))[0]))
        self.short = [(width, [i for i, _ in members], np.array([h for _, h in members], np.uint64))
                      for width, members in sorted(short.items())]
        self.classes = []
        for length, members in sorted(by_class.items()):
            values = np.concatenate([min_hashes(self.sets[i], len(self.sets[i]))[:, 0] for i in members])
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[values >> 12] = True
            self.classes.append((length, seen, values[order], np.repeat(members, SIGNATURE)[order]))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that agree in a MinHash value with some window of their size class."""
        found: set[int] = set()
        if not self.classes:
            return found
        # Minima of runs of half the class length; a window is three runs that follow one another.
        size = self.classes[0][0] // 2
        runs = min_hashes(shingles, size)
        for length, seen, values, members in self.classes:
            while size < length // 2:
                size *= 2
                pairs = runs[:, ::2].copy()
                second = runs[:, 1::2]
                np.minimum(pairs[:, :second.shape[1]], second, out=pairs[:, :second.shape[1]])
                runs = pairs
            window = runs.copy()
            for shift in (1, 2):
                np.minimum(window[:, :-shift], runs[:, shift:], out=window[:, :-shift])
            hits = window[seen[window >> 12]]
            first, last = np.searchsorted(values, hits), np.searchsorted(values, hits, "right")
            for at in np.flatnonzero(last > first):
                found.update(members[first[at]:last[at]].tolist())
        return found

    def leaks(self, text: str | None) -> list[dict]:
        """Items contained in a text, with the share of their shingles that it holds."""
        words = word_hashes(text or "")
        found = []
        for width, ids, hashes in self.short:
            if len(words) >= width:
                held = np.isin(hashes, shingle_hashes(words, width))
                found += [{"item_id": ids[at], "containment": 1.0} for at in np.flatnonzero(held)]
        if len(words) < WIDTH:
            return found
        shingles = shingle_hashes(words, WIDTH)
        for i in sorted(self.candidates(shingles)):
            share = float(np.isin(self.sets[i], shingles).mean())
            if share >= self.threshold:
                found.append({"item_id": self.ids[i], "containment": share})
        return found


def leaked_items(benchmark: DataFrame, threshold: float = 0.8, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> list[Column]:
    """Columns that list, for each row's ``text``, the items of ``benchmark`` that it contains.

    There is one column for each block of the benchmark: a block holds about
    ``BLOCK_CHARS`` characters, so what is sent to the executors at once is
    bounded however large the benchmark grows.  Null texts and texts
    without words have no shingles and match nothing.  Repeated
    items are reported once for each repetition.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // BLOCK_CHARS) or 1
    columns = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        columns.append(_search(spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], threshold)))(text))
    return columns


def _search(index: Broadcast):
    @F.arrow_udf(LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([index.value.leaks(t.as_py()) for t in batch], pa.list_(_LEAK))

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and contained benchmark item: doc_id, item_id, containment."""
    found = [documents.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
             for leaks in leaked_items(benchmark, threshold)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def drop_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, unchanged, that contain no benchmark item."""
    for leaks in leaked_items(benchmark, threshold):
        documents = documents.where(F.size(leaks) == 0)
    return documents
