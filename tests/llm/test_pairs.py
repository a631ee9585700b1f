"""Near duplicates and benchmark search against brute force on made-up texts."""

import random

import pytest

from hydrolens.llm.components import components
from hydrolens.llm.decontamination import drop_leaks, find_leaks
from hydrolens.llm.near_duplicates import keep_one_per_class, near_duplicates, prefix_depths

SCHEMA = "doc_id long, text string, class_id string"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(3), []
    for n in (12, 60, 200):
        for _ in range(6):
            base = words(rng, n)
            out.append(base)
            for edits in (0, 1, 2, 4, 8):
                copy = list(base)
                for at in rng.sample(range(n), edits):
                    copy[at] = "new" + copy[at]
                out.append(copy)
    return [" ".join(w) for w in out] + ["one two", "one two", "one three"]


def test_links_and_classes_equal_brute_force(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(900, None, None), (901, "", None), (902, " .", None)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {i: shingles(t) for i, t, _ in rows if i < 900}
    near = {i: {k for k in sets if k != i and len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])} for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[k] for k in near[i])]) for i in sets}
    assert {i: found[i].n_links for i in sets} == {i: len(near[i]) for i in sets}
    assert {i: found[i].class_id for i in sets} == label
    assert [(found[i].class_id, found[i].n_links) for i in (900, 901, 902)] == [(900, 0), (901, 0), (902, 0)]


def test_near_copies_among_thousands_of_texts_with_the_same_passage(spark):
    rng = random.Random(11)
    passage = words(rng, 150)
    rows = [(i, " ".join(passage + words(rng, 110)), "x") for i in range(3_000)]
    for i in range(3_000, 3_060, 2):
        notice = passage + words(rng, 10)
        rows += [(i + k, " ".join(notice + words(rng, 15)), "x") for k in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {
        i: (i, 0) if i < 3_000 else (i - i % 2, 1) for i in range(3_060)}


def test_missing_and_repeated_ids(spark):
    text = " ".join(words(random.Random(1), 30))
    rows = [(None, text, "a"), (5, text, "b"), (5, text, "b"), (None, "alone here", "c"), (7, None, "d")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.class_id or 0, r.n_links) for r in near_duplicates(docs).collect()) == [
        (0, 0), (5, 2), (5, 2), (5, 2), (7, 0)]
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.class_id) for r in kept.collect()) == [(0, "c"), (5, "b"), (7, "d")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefixes_are_shortened_until_the_target():
    assert prefix_depths(0.8) == [8, 6]
    assert prefix_depths(1.0) == [8]


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)]
    found = {r.node: r.label for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_contained_items_are_found_in_long_texts(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate((6, 14, 20, 33, 59, 120, 120))]
    docs = [(i, " ".join(words(rng, 3_000) + text.upper().split() + words(rng, i * 7)), "k") for i, text in items]
    half = " ".join(words(rng, 50) + items[4][1].split()[:30] + words(rng, 50))
    docs += [(50, half, "k"), (51, None, "k"), (52, "", "k"), (53, items[3][1], "k"), (53, items[3][1], "k")]
    docs = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items + [(90, None), (91, "too few words")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [
        (i, i) for i in range(7)] + [(53, 3), (53, 3)]
    clean = drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [50, 51, 52]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_of_few_words_are_found(spark):
    docs = [(1, "Who wrote Faust? Nobody here knows it.", "k"), (2, "who wrote faust", "k"), (3, "Who wrote the Faust", "k"),
            (4, "Faust", "k"), (5, None, "k")]
    docs = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame([(7, "Who wrote Faust?"), (8, "nobody here knows it"), (9, "?")], "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, benchmark).collect()) == [(1, 7, 1.0), (1, 8, 1.0), (2, 7, 1.0)]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4, 5]
