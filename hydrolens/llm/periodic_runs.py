"""Stretches of words that repeat with a fixed period, and texts without the repeats.

At every dyadic scale the words are cut into blocks, and an exact convolution
finds where each block occurs again in the windows behind it.  The distance of
such a place is a possible period.  It is extended in both directions for as
long as words at that distance are equal, which gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.exact_convolution import block_matches, largest_code
from hydrolens.llm.shingles import mixed

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_BLOCK = 8
LARGEST_BLOCK = 512
BATCH_WORDS = 500_000
ROW_NUMBERS = 1 << 18

PRIMES = (2 ** 31 - 1, 2 ** 31 - 19)
RUNS = "array<struct<start:long,length:long,period:long>>"


class WordLine:
    """The words of several texts in one line, each text closed by a number of its own.

    Prefix sums of the words, weighted by powers of a base modulo two primes,
    tell whether two stretches are equal without reading them.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        value = mixed(words.astype(np.uint64))
        self.sums, self.powers = [], []
        for prime in map(np.uint64, PRIMES):
            power = np.ones(1, np.uint64)
            step = np.uint64(0x5DEECE66D % int(prime))
            while len(power) <= len(words):
                power = np.concatenate([power, power * step % prime])
                step = step * step % prime
            self.powers.append(power)
            total = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(value % prime * power[:len(words)] % prime, out=total[1:])
            self.sums.append(total % prime)

    def equal(self, at: np.ndarray, distance: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``at`` on equal those ``distance`` further."""
        same = np.ones(len(at), bool)
        for prime, sums, powers in zip(map(np.uint64, PRIMES), self.sums, self.powers):
            here = (sums[at + size] + prime - sums[at]) % prime * powers[distance] % prime
            there = (sums[at + distance + size] + prime - sums[at + distance]) % prime
            same &= here == there
        return same

    def extended(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the longest stretch around ``at`` in which words ``distance`` apart are equal."""
        def longest(most: np.ndarray, begins) -> np.ndarray:
            low, high = np.zeros_like(most), most
            while (low < high).any():
                middle = (low + high + 1) // 2
                fits = self.equal(begins(middle), distance, middle)
                low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
            return low
        after = longest(len(self.words) - at - distance, lambda size: at)
        before = longest(at, lambda size: at - size)
        return at - before, at + distance + after


def repeated_blocks(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a block occurs again.

    Blocks begin at multiples of ``period``; the distances are from ``period``
    to twice that, and from 1 at the first scale.
    """
    size = min(period, LARGEST_BLOCK)
    nearest = 0 if period == FIRST_BLOCK else period
    n_blocks = len(words) // period
    codes = np.zeros((n_blocks + 2) * period + size)
    codes[:len(words)] = mixed(words.astype(np.uint64)) >> np.uint64(40)
    codes %= largest_code(size) + 1
    begins = np.arange(n_blocks) * period
    shifts = np.arange(nearest, 2 * period, size)
    places, distances = [np.zeros(0, int)], [np.zeros(0, int)]
    views = np.lib.stride_tricks.sliding_window_view(codes, 2 * size)
    per_part = max(1, ROW_NUMBERS // (2 * size))
    for shift in shifts:
        for first in range(0, n_blocks, per_part):
            at = begins[first:first + per_part]
            block, further = np.nonzero(block_matches(views[at, :size], views[at + shift]))
            places.append(at[block])
            distances.append(shift + further)
    at, distance = np.concatenate(places), np.concatenate(distances)
    inside = (distance > 0) & (at + distance + size <= len(words))
    return at[inside], distance[inside]


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (begin, end, period) of all runs, by begin and end.

    ``words`` holds texts one after the other, longest first, each closed by a
    number that occurs nowhere else; ``ends`` are the places after those.
    """
    sizes = np.diff(ends, prepend=0) - 1
    found = []
    period = FIRST_BLOCK
    line = WordLine(words)
    while True:
        # A run has three periods, so shorter texts have none at this scale.
        taking = np.count_nonzero(sizes >= max(MIN_WORDS, MIN_PERIODS * (1 if period == FIRST_BLOCK else period)))
        if not taking:
            break
        at, distance = repeated_blocks(words[:ends[taking - 1]], period)
        begin, end = line.extended(at, distance)
        long_enough = end - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * distance)
        found.append(np.column_stack([begin, end, distance])[long_enough])
        period *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), int)
    # Multiples of a period give the same stretch; the least one counts.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def without_repeats(words: list[bytes], runs: list[dict[str, int]]) -> bytes:
    """The words joined by spaces, less those of each run after its first period."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for run in runs:
            dropped[run["start"] + run["period"]:run["start"] + run["length"]] = True
        words = [words[at] for at in np.flatnonzero(~dropped)]
    return b" ".join(words)


def runs_of_texts(texts: list[list[bytes]]) -> list[list[dict[str, int]]]:
    """The runs of each text, given as its words."""
    order = sorted((at for at, words in enumerate(texts) if len(words) >= MIN_WORDS), key=lambda at: -len(texts[at]))
    found: list[list[dict[str, int]]] = [[] for _ in texts]
    if not order:
        return found
    number = defaultdict(count().__next__)
    parts = []
    for at in order:
        parts += map(number.__getitem__, texts[at])
        parts.append(number[at])
    ends = np.cumsum([len(texts[at]) + 1 for at in order])
    runs = find_runs(np.array(parts), ends)
    for text, (begin, end, period) in zip(np.searchsorted(ends, runs[:, 0], "right"), runs.tolist()):
        start = begin - (int(ends[text - 1]) if text else 0)
        found[order[text]].append({"start": start, "length": end - begin, "period": period})
    return found


def batches_of_words(values: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts of an Arrow batch, about ``BATCH_WORDS`` at a time."""
    texts: list[list[bytes]] = []
    size = 0
    for value in values.cast(pa.binary()):
        texts.append((value.as_py() or b"").split())
        size += len(texts[-1])
        if size >= BATCH_WORDS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def find_periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, runs and collapsed.

    A run is a stretch of at least 24 words and three periods in which words
    one period apart are equal, as long as it can be, with its least period.
    ``runs`` lists start (word number from 0), length and period by start, then
    period.  ``collapsed`` is the text with single spaces and without the words
    that lie in a run after its first period.  A null text has no words.
    Columns of those names are replaced.
    """

    @F.arrow_udf(f"struct<n_words:long,runs:{RUNS},collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            sizes, runs, texts = [], [], []
            for block in batches_of_words(batch):
                found = [sorted(of_text, key=lambda r: (r["start"], r["period"])) for of_text in runs_of_texts(block)]
                sizes += map(len, block)
                runs += found
                texts += map(without_repeats, block, found)
            yield pa.StructArray.from_arrays([
                pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string()),
            ], names=["n_words", "runs", "collapsed"])

    found = documents.withColumn("_found", find(F.col(text)))
    return found.withColumns({name: F.col("_found")[name] for name in ("n_words", "runs", "collapsed")}).drop("_found")


def run_summaries(documents: DataFrame) -> DataFrame:
    """One row per document: its strongest run, and digests of its runs and of the text without repeats.

    The strongest run has the most periods; among equals the first start, then
    the least period counts.  Without a run its columns are null.
    exponent_milli is the number of periods in thousandths, rounded down.
    """
    found = find_periodic_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))

    def stronger(best, run):
        """Compares length / period without division."""
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (more > 0), run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), stronger)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
