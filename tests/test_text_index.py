"""The stored search index against a scan of the tables."""

from __future__ import annotations

import re
import tempfile

from hydrolens.operators import text_index
from hydrolens.operators.search import keyword_search


def test_a_row_is_stored_once_and_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="index-test-")
    table = spark.createDataFrame([("Lakeside lake",), ("lake",), ("Lakeside lake",), ("river",)], "zone string")
    text_index.build_index({"zones": table}, folder)
    assert spark.read.parquet(f"{folder}/rows").count() == 4
    terms = spark.createDataFrame([("lake",), ("side",), ("sea",)], "term string")
    assert sorted(map(tuple, text_index.count_matches(spark, folder, terms).collect())) == [("lake", "zones", 3), ("side", "zones", 2)]
