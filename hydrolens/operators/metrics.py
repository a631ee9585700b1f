"""Declarative metric requests: filter a named table, aggregate one column.

A request names a dataset, a column, an aggregate (sum, mean, max, min),
a list of ``(column, op, value)`` filters and a time scope.  Every data table
is read once, however many requests there are, and no row is tested against
single requests.

The values that requests compare a column with cut it into steps: one for each
such value and one for each gap between two.  All rows on the same steps answer
every request alike, so they are added up to one cell.  Four neighbouring steps
make a step of the next level, and so on, so that a range of steps is a few
steps of several levels.  Requests and cells then meet in a join on their steps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from hydrolens.functions import parse_decimal_text
from hydrolens.functions.numbers import PLAIN_DECIMAL

COMPARISONS = (">", ">=", "<", "<=", "==", "!=")
# Stands for the year of a row in the tests of time scopes; not a column name.
YEAR = ""
AGGREGATES = ("sum", "mean", "max", "min")
# Steps of null and NaN cells; those of all other cells follow.
NULL, NAN, FIRST = 0, 1, 2
# Rows or cells that a task holds before it passes them on.
BLOCK = 1 << 20
# How the parts of an answer are put together.
PARTS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
CELLS = "grain int, steps array<int>, _count long, _sum double, _min double, _max double"
_PLAIN = re.compile(PLAIN_DECIMAL)
_SPEC_FIELDS = ["dataset", "column", "filters", "scope_type", "year", "start_year", "end_year"]


def latest_requests(requests: DataFrame) -> DataFrame:
    """One request per question and name: the one with the greatest request_id."""
    w = Window.partitionBy("question_id", "name").orderBy(F.desc("request_id"))
    return (requests.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _spec_key() -> Column:
    """A short key of what a request asks for, equal for all its aggregates."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in _SPEC_FIELDS]))))


def _as_number(value: str | None) -> float | None:
    """A filter value read as a plain decimal number, else None (never matches)."""
    if value is None or not _PLAIN.match(value.strip()):
        return None
    return float(value.strip())


def _numeric_values(df: DataFrame, col: str) -> Column:
    dt = df.schema[col].dataType
    if isinstance(dt, NumericType):
        return F.col(col).cast("double")
    if isinstance(dt, StringType):
        return parse_decimal_text(F.col(col))
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return F.lit(None).cast("double")
    return F.lit(None).cast("double")


def _has_year(df: DataFrame) -> bool:
    return ("year" in df.columns and isinstance(df.schema["year"].dataType, NumericType)) \
        or "date" in df.columns


class Scale:
    """The steps into which the values named by requests cut a column."""

    def __init__(self, values: set, numeric: bool):
        self.numeric = numeric
        self.values = np.unique(np.array(list(values), float)) if numeric else np.array(sorted(values), object)
        self.end = 4
        while self.end < FIRST + 2 * len(self.values) + 1:
            self.end *= 4

    def place(self, cells: np.ndarray) -> np.ndarray:
        """The step of each cell: odd places after ``FIRST`` for named values, even ones for the gaps."""
        return FIRST + np.searchsorted(self.values, cells, "left") + np.searchsorted(self.values, cells, "right")

    def steps(self, cells: pa.Array) -> pa.Array:
        """The step of each cell of a batch; each different text is looked up once."""
        if self.numeric:
            numbers = cells.to_numpy(zero_copy_only=False).astype(float)
            steps = np.where(np.isnan(numbers), NAN, self.place(numbers))
        else:
            texts = cells.dictionary_encode()
            places = np.append(self.place(texts.dictionary.to_numpy(zero_copy_only=False)), NULL)
            steps = places[texts.indices.fill_null(len(places) - 1).to_numpy(zero_copy_only=False)]
        return pa.array(np.where(cells.is_null().to_numpy(zero_copy_only=False), NULL, steps), pa.int32())

    def passing(self, tests: list[tuple[str, float | str | None]]) -> list[tuple[int, int]]:
        """The steps that pass all tests, as (level, step).

        Null cells pass ``!=`` only, and no cell compares with a value that cannot be read.
        """
        low, high, barred = NULL, self.end - 1, set()
        for op, value in tests:
            if value is None:
                low, high = (low, min(high, NULL)) if op == "!=" else (self.end, high)
                continue
            at = int(self.place(np.array([value], self.values.dtype))[0])
            if op == "!=":
                barred.add(at)
                continue
            low = max(low, {">": at + 1, ">=": at, "==": at}.get(op, FIRST))
            high = min(high, {"<": at - 1, "<=": at, "==": at}.get(op, high))
        found = []
        for bar in [*sorted(b for b in barred if low <= b <= high), high + 1]:
            found += _levels(low, bar - 1)
            low = bar + 1
        return found


def _levels(low: int, high: int) -> list[tuple[int, int]]:
    """The fewest (level, step) that make up the steps from ``low`` to ``high``."""
    found, level = [], 0
    while low <= high:
        while low <= high and low % 4:
            found.append((level, low))
            low += 1
        while low <= high and (high + 1) % 4:
            found.append((level, high))
            high -= 1
        low, high, level = low // 4, (high + 1) // 4 - 1, level + 1
    return found


def _filter_value(value: str | None, numeric: bool) -> float | str | None:
    return _as_number(value) if numeric else value


def _tests(spec: dict, scales: dict[str, Scale]) -> dict[str, list]:
    """What a request asks of each column; filters on unknown columns or with unknown operators are left out."""
    tests: dict[str, list] = {}
    bounds = {"year": [("==", "year")], "range": [(">=", "start_year"), ("<=", "end_year")]}
    for op, bound in bounds.get(spec["scope_type"], []):
        if YEAR in scales and spec[bound] is not None:
            tests.setdefault(YEAR, []).append((op, float(spec[bound])))
    for f in spec["filters"] or []:
        if f["column"] != YEAR and f["column"] in scales and f["op"] in COMPARISONS:
            tests.setdefault(f["column"], []).append((f["op"], _filter_value(f["value"], scales[f["column"]].numeric)))
    return tests


def _scales(specs: DataFrame, tables: dict[str, DataFrame]) -> dict[str, dict[str, Scale]]:
    """For each table, the scales of the columns that requests test.

    Only the different values of each column are collected, not the requests.
    """
    filters = specs.select("dataset", F.explode("filters").alias("f")).where(F.col("f.op").isin(*COMPARISONS))
    years = specs.select("dataset", F.explode(F.array("year", "start_year", "end_year")).alias("value"))
    named = filters.select("dataset", "f.column", "f.value").unionByName(
        years.select("dataset", F.lit(YEAR).alias("column"), F.col("value").cast("string"))).distinct()
    values: dict[str, dict[str, set]] = {name: {} for name in tables}
    for dataset, column, value in named.collect():
        values[dataset].setdefault(column, set()).add(value)
    scales: dict[str, dict[str, Scale]] = {}
    for name, df in tables.items():
        numeric = {f.name: isinstance(f.dataType, NumericType) for f in df.schema.fields}
        numeric |= {YEAR: True} if _has_year(df) else {}
        scales[name] = {c: Scale({_filter_value(v, numeric[c]) for v in held} - {None}, numeric[c])
                        for c, held in values[name].items() if c in numeric}
    return scales


def _asked_cells(specs: DataFrame, scales: dict) -> tuple[list[tuple[str, str, dict]], DataFrame]:
    """The grains that requests need, and for each request the cells that make up its rows.

    A grain is a table, the column to aggregate and the level of each tested column.  Their number depends on the
    columns that are tested together, not on the number of requests.
    """
    spark = specs.sparkSession
    shared = spark.sparkContext.broadcast(scales)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[str], list[dict]]]:
        for batch in batches:
            for spec in batch.to_pylist():
                of = shared.value[spec["dataset"]]
                tests = _tests(spec, of)
                columns = sorted(tests)
                levels = []
                for c in columns:
                    levels.append({})
                    for level, step in of[c].passing(tests[c]):
                        levels[-1].setdefault(level, []).append(step)
                yield spec, columns, levels

    def grains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {(spec["dataset"], spec["column"], json.dumps(dict(zip(columns, chosen))))
                 for spec, columns, levels in passing(batches) for chosen in product(*levels)}
        yield pa.RecordBatch.from_arrays([pa.array([g[i] for g in found], pa.string()) for i in range(3)],
                                         names=["dataset", "column", "levels"])

    wanted = sorted(tuple(r) for r in specs.mapInArrow(grains, "dataset string, column string, levels string")
                    .distinct().collect())
    numbers = spark.sparkContext.broadcast({g: i for i, g in enumerate(wanted)})

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, grain, steps = [], [], []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(grain, pa.int32()), pa.array(steps, pa.list_(pa.int32()))],
                names=["_spec", "grain", "steps"])

        for spec, columns, levels in passing(batches):
            for chosen in product(*levels):
                number = numbers.value[spec["dataset"], spec["column"], json.dumps(dict(zip(columns, chosen)))]
                for place in product(*[of[level] for of, level in zip(levels, chosen)]):
                    keys.append(spec["_spec"])
                    grain.append(number)
                    steps.append(place)
                    if len(keys) == 10_000:
                        yield out()
                        keys, grain, steps = [], [], []
        yield out()

    return ([(dataset, column, json.loads(levels)) for dataset, column, levels in wanted],
            specs.mapInArrow(cells, "_spec binary, grain int, steps array<int>"))


def _add_up(rows: pa.Table, keys: list[str]) -> pa.Table:
    """One row for each combination of ``keys``, with the parts of all answers put together."""
    parts = [c for c in rows.column_names if c.split(" ")[0] in PARTS]
    how = [(c, PARTS[c.split(" ")[0]]) for c in parts]
    added = rows.group_by(keys, use_threads=False).aggregate(how)
    return pa.table({**{k: added[k] for k in keys}, **{c: added[f"{c}_{f}"] for c, f in how}})


def _cells(df: DataFrame, grains: dict[int, tuple[str, dict]], scales: dict[str, Scale]) -> DataFrame:
    """The rows of a table added up to the cells of each grain, by task.

    Only columns that some request names are read.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = sorted({column for column, _ in grains.values()})
    tested = sorted({c for _, levels in grains.values() for c in levels})
    cells = [F.nanvl(_numeric_values(df, c), F.lit(None).cast("double")).alias(f"value {c}") for c in values]
    for c in tested:
        cell = F.col(c) if c != YEAR else F.col("year") if isinstance(types.get("year"), NumericType) else F.year("date")
        cells.append(cell.cast("double" if scales[c].numeric else "string").alias(f"step {c}"))
    # Finer grains first: coarser ones are added up from their cells.
    by_levels: dict[tuple, list] = {}
    for number, (column, levels) in grains.items():
        by_levels.setdefault(tuple(sorted(levels.items())), []).append((number, column))
    order = sorted(by_levels.items(), key=lambda g: (-len(g[0]), sum(level for _, level in g[0])))
    shared = df.sparkSession.sparkContext.broadcast((order, {c: scales[c] for c in tested}))
    finest = [f"step {c}" for c in tested]

    def placed(batch: pa.RecordBatch) -> pa.Table:
        columns = {f"step {c}": scale.steps(batch.column(f"step {c}")) for c, scale in shared.value[1].items()}
        for c in values:
            cell = batch.column(f"value {c}")
            columns[f"count {c}"] = cell.is_valid().cast(pa.int64())
            columns |= {f"{part} {c}": cell for part in ("sum", "min", "max")}
        return pa.table(columns)

    def all_grains(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        made = [(dict.fromkeys(tested, 0), rows)]
        for levels, asked in shared.value[0]:
            of, source = min((m for m in made if all(c in m[0] and m[0][c] <= level for c, level in levels)),
                             key=lambda m: m[1].num_rows)
            for c, level in levels:
                at = source.column_names.index(f"step {c}")
                coarser = pc.shift_right(source[f"step {c}"], pa.scalar(2 * (level - of[c]), pa.int32()))
                source = source.set_column(at, f"step {c}", coarser)
            keys = [f"step {c}" for c, _ in levels]
            added = _add_up(source, keys)
            if 2 * added.num_rows <= source.num_rows:  # others save little and would only take memory
                made.append((dict(levels), added))
            for number, column in asked:
                some = added.filter(pc.greater(added[f"count {column}"], 0))
                steps = np.empty((some.num_rows, len(keys)), np.int32)
                for i, k in enumerate(keys):
                    steps[:, i] = some[k].to_numpy()
                ends = np.arange(some.num_rows + 1, dtype=np.int32) * len(keys)
                yield from pa.table({
                    "grain": np.full(some.num_rows, number, np.int32),
                    "steps": pa.ListArray.from_arrays(ends, steps.ravel()),
                    **{f"_{part}": some[f"{part} {column}"] for part in PARTS}}).to_batches(max_chunksize=10_000)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(placed(batch))
            size += batch.num_rows
            if size >= BLOCK:
                held = [_add_up(pa.concat_tables(held), finest)]
                size = held[0].num_rows
                if size > BLOCK // 2:
                    yield from all_grains(held[0])
                    held, size = [], 0
        if size:
            yield from all_grains(_add_up(pa.concat_tables(held), finest))

    return df.select(*cells).mapInArrow(add_up, CELLS)


def evaluate_metric_requests(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Answer every request; one row per question and name (latest request wins).

    ``error`` is the first of 'unknown dataset', 'unknown column', 'no data',
    'unknown aggregate' that applies, else null; ``value`` is null on error.
    """
    req = latest_requests(requests).withColumn("_spec", _spec_key())
    known = F.lit(False)
    for name, df in tables.items():
        known |= (F.col("dataset") == name) & F.col("column").isin(df.columns)
    specs = req.select("_spec", *_SPEC_FIELDS).where(known).dropDuplicates(["_spec"])
    scales = _scales(specs, tables)
    grains, asked = _asked_cells(specs, scales)
    cells = req.sparkSession.createDataFrame([], CELLS)
    for name, df in tables.items():
        own = {i: (column, levels) for i, (dataset, column, levels) in enumerate(grains) if dataset == name}
        if own:
            cells = cells.unionByName(_cells(df, own, scales[name]))

    def added() -> list[Column]:
        return [getattr(F, how)(f"_{part}").alias(f"_{part}") for part, how in PARTS.items()]

    cells = cells.groupBy("grain", "steps").agg(*added())
    answered = (asked.join(cells, ["grain", "steps"]).groupBy("_spec").agg(*added())
                .select("_spec", F.col("_count").alias("_n"), *[F.col(f"_{a}").alias(a) for a in ("sum", "min", "max")]))
    known_cols = F.create_map(*[x for n, df in tables.items()
                                for x in (F.lit(n), F.array(*[F.lit(c) for c in df.columns]))])
    out = req.join(answered, "_spec", "left").withColumn("mean", F.col("sum") / F.col("_n"))
    value = F.coalesce(*[F.when(F.col("agg") == agg, F.col(agg)) for agg in AGGREGATES])
    error = (F.when(~F.col("dataset").isin(list(tables)), "unknown dataset")
             .when(~F.array_contains(known_cols[F.col("dataset")], F.col("column")), "unknown column")
             .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "no data")
             .when(~F.col("agg").isin(*AGGREGATES), "unknown aggregate"))
    return (out.withColumn("error", error)
            .select("question_id", "name", "request_id", "dataset", "column", "agg",
                    F.when(F.col("error").isNull(), value).alias("value"), "error"))


def compare_metric_pairs(answers: DataFrame) -> DataFrame:
    """For questions with two or more answers, which of the first two is greater."""
    w = Window.partitionBy("question_id").orderBy("request_id")
    ranked = answers.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = ranked.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max(F.when(F.col("_rn") == 1, F.col("name"))).alias("left_name"),
        F.max(F.when(F.col("_rn") == 2, F.col("name"))).alias("right_name"),
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("right_value"))
    lv, rv = F.col("left_value"), F.col("right_value")
    verdict = (F.when(lv.isNull() | rv.isNull(), F.lit(None).cast("string"))
               .when(lv > rv, "left").when(lv < rv, "right").otherwise("tie"))
    return (pairs.where(F.col("_k") == 2)
            .select("question_id", "left_name", "right_name", "left_value", "right_value",
                    verdict.alias("verdict")))
