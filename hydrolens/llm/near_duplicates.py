"""Similarity join of documents on word shingles with a MinHash LSH forest.

Every distinct shingle set has a MinHash signature, cut into the paths of
several prefix tries.  Texts that share a long enough prefix in some trie meet
there; prefixes are shortened from the full path until a pair at the threshold
is found with the target recall.  Each trie node links its members to its least
member only, so a node of any size gives as many rows as it has members.

Links whose signatures are clearly apart are dropped.  A node that lost a link,
such as one of many texts around a common passage, may still hold near copies
that are linked to nothing, so there all signatures are compared with each
other, block by block, and texts are linked to one text of their kind.  That
joins all texts that meet and are not clearly apart into
candidate groups, and within each group the exact Jaccard similarity of all
pairs is computed block by block.  Pairs are counted and joined into classes
where they are computed and never become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import per_text, settled
from hydrolens.llm.components import components
from hydrolens.llm.shingles import shingle_set

TRIES = 24
FULL_DEPTH = 8
TARGET_RECALL = 0.999
BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 2_000_000
BLOCK_SIGNATURES = 4_000
LAST_ID = (1 << 63) - 1

_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(1, 1 << 32, TRIES * FULL_DEPTH, dtype=np.uint32) | 1)[:, None]
_TERMS = _RANDOM.integers(0, 1 << 32, TRIES * FULL_DEPTH, dtype=np.uint32)[:, None]


def prefix_depths(threshold: float, target: float = TARGET_RECALL) -> list[int]:
    """The full depth and the first shorter one at which a pair at ``threshold`` meets with ``target`` chance."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TRIES < target:
        depth -= 1
    return sorted({FULL_DEPTH, depth}, reverse=True)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each MinHash value; the path of trie t is bytes t * FULL_DEPTH onwards."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.concatenate([(_FACTORS * part + _TERMS).min(axis=1, keepdims=True)
                             for part in np.array_split(short, len(short) // 4096 + 1)], axis=1).min(axis=1)
    return (lowest >> np.uint32(3)).astype(np.uint8).tobytes()


def signed_texts(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, and for texts with words: a digest of text and of shingle set, set size and signature."""

    def make():
        def sign(text: str | None) -> tuple:
            shingles = shingle_set(text, width)
            if len(shingles) == 0:
                return None, 0, None
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            return digest, len(shingles), signature(shingles)
        return sign

    sign = per_text(make, {"set_key": "binary", "n_shingles": "long", "signature": "binary"})
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(), sign("text").alias("s"))
            .select("doc_id", "text_key", "s.*"))


def text_key() -> Column:
    return F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key")


def trie_nodes(texts: DataFrame, depths: list[int]) -> DataFrame:
    """Rows (node, place): each text at its place in every trie, once for each depth."""
    places = [F.struct(F.lit(trie * 100 + depth).alias("at"),
                       F.substring("signature", trie * FULL_DEPTH + 1, depth).alias("path"))
              for trie in range(TRIES) for depth in depths]
    return texts.select("node", F.explode(F.array(*places)).alias("place")).select(
        "node", F.xxhash64("place.at", "place.path").alias("place"))


def agreeing(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many bytes the signatures (rows) agree with the others."""
    # Eight counts side by side in each sum, added up by the product; all stay below 256.
    sums = (signatures == others).view(np.uint64).sum(axis=1, dtype=np.uint64)
    return (sums * np.uint64(0x0101010101010101)) >> np.uint64(56)


def signature_classes(signatures: np.ndarray, least: float) -> np.ndarray:
    """For each signature the first of its class; classes are joined by pairs that agree in ``least`` bytes."""
    root = np.arange(len(signatures))
    rest, left = root, signatures
    while len(rest):
        reached, rest, left = [rest[0]], rest[1:], left[1:]
        for at in reached:  # grows on the way
            near = agreeing(left, signatures[at]) >= least
            if near.any():
                root[rest[near]] = reached[0]
                reached.extend(rest[near])
                rest, left = rest[~near], left[~near]
    return root


def links_within(members: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all texts of a place whose signatures agree in ``least`` bytes, directly or through others."""
    sizes = members.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = members.join(sizes, "place").join(signatures, "node").withColumn("block", block).select(
        "place", "node", "signature", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("place", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
             "node", "signature")

    def join(table: pa.Table) -> pa.Table:
        joined = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(table), -1)
        root = signature_classes(joined, least)
        linked = np.flatnonzero(root != np.arange(len(root)))
        node = table["node"].combine_chunks()
        return pa.table({"a": node.take(pa.array(linked)), "b": node.take(pa.array(root[linked]))})

    node = "struct<id:long,key:binary>"
    return pairs.groupBy("place", "low", "high").applyInArrow(join, f"a {node}, b {node}").distinct()


def candidate_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all texts that meet in a trie and whose signatures are not clearly apart."""
    size, depths = TRIES * FULL_DEPTH, prefix_depths(threshold)
    members = trie_nodes(texts, depths)
    shared = members.groupBy("place").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    links = (members.join(shared, "place").where("node != hub")
             .groupBy(F.col("node").alias("a"), F.col("hub").alias("b")).agg(F.collect_list("place").alias("places")))
    signatures = texts.select("node", "signature")
    # Five standard errors of the estimate below the threshold.
    least = size * (threshold - 5 * (threshold * (1 - threshold) / size) ** 0.5)

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, size) for x in (left, right))
        return pa.array(agreeing(a, b) >= least)

    judged = settled(
        links.join(signatures.withColumnRenamed("signature", "left"), F.col("a") == F.col("node")).drop("node")
        .join(signatures.withColumnRenamed("signature", "right"), F.col("b") == F.col("node"))
        .select("a", "b", "places", close("left", "right").alias("close"))
        .withColumn("places", F.when(~F.col("close"), F.col("places"))))
    # Texts that meet at a longer prefix also meet at the shortest, so only those places are searched.
    parted = judged.select(F.explode("places").alias("place")).distinct()
    within = links_within(trie_nodes(texts, depths[-1:]).join(parted, "place"), signatures, least)
    return judged.where("close").select("a", "b").unionByName(within)


def shared_counts(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set in turn, how many elements it shares with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for s in sets:
        first, last = np.searchsorted(values, s), np.searchsorted(values, s, "right")
        size = last - first
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        yield np.bincount(owner[at], minlength=len(sets))


def block_classes(table: pa.Table, threshold: float, width: int) -> pa.Table:
    """Exact links between the texts of a block, or of two blocks: per text the
    number of documents it links to here and one text of its class here."""
    sets = [shingle_set(text.as_py(), width) for text in table["text"]]
    size = np.array([len(s) for s in sets])
    copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
    across = table["low"][0].as_py() != table["high"][0].as_py()
    root = np.arange(len(sets))
    linked = np.zeros(len(sets), np.int64)
    for i, shared in enumerate(shared_counts(sets)):
        near = shared >= threshold * (size + size[i] - shared) - 1e-9
        near[i] = False
        if across:
            near &= block != block[i]
        linked[i] = copies[near].sum()
        roots = np.unique(root[np.append(np.flatnonzero(near), i)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    node = table["node"].combine_chunks()
    return pa.table({"a": node, "b": node.take(pa.array(root)), "linked": linked})


def exact_links(documents: DataFrame, texts: DataFrame, groups: DataFrame,
                threshold: float, width: int) -> DataFrame:
    """Rows (a, b, linked): a text, a text of its class and its number of linked documents, by block."""
    members = groups.join(texts, "node")
    sizes = members.groupBy("label").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    chosen = members.join(sizes, "label").select("node", "label", "copies", "blocks", "text_key", "doc_id")
    # Copies of a text have ids of their own, so that they are spread over the tasks of this join.
    found = (documents.select(F.col("doc_id").cast("long").alias("id"), text_key().alias("key"), "text")
             .join(chosen, F.col("key").eqNullSafe(F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
             .dropDuplicates(["node"]))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = found.withColumn("block", block).select(
        "label", "node", "copies", "block", "text",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "copies", "block", "text")
    node = "struct<id:long,key:binary>"
    return pairs.groupBy("label", "low", "high").applyInArrow(
        lambda table: block_classes(table, threshold, width), f"a {node}, b {node}, linked long")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """One row per document: doc_id, text_key, class_id and n_links.

    ``class_id`` is the least doc_id among the documents joined, directly or
    through others, by links of at least ``threshold`` Jaccard similarity on
    shingles of ``width`` words; ``n_links`` counts the documents that a
    document links to, copies included.  Texts of fewer words are one shingle.
    Null texts and texts without words are classes of their own.  Documents
    without an id take part; a class of only those has a null class_id.
    """
    signed = settled(signed_texts(documents, width))
    texts = settled(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("order"), "doc_id", "text_key",
                       "n_shingles", "signature")).alias("first"), F.count("*").alias("copies"))
        .select(F.struct(F.col("first.order").alias("id"), F.col("set_key").alias("key")).alias("node"),
                "first.doc_id", "first.text_key", "first.n_shingles", "first.signature", "copies"))
    groups = components(candidate_links(texts, threshold))
    links = settled(exact_links(documents, texts, groups, threshold, width))
    classes = components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    by_text = (texts.select("node", "copies").join(counted, "node", "left").join(classes, "node", "left")
               .select(F.col("node.key").alias("set_key"), F.coalesce("label", "node").getField("id").alias("first_id"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.join(by_text, "set_key", "left").select(
        "doc_id", "text_key",
        F.nullif(F.coalesce("first_id", "doc_id"), F.lit(LAST_ID)).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def keep_one_per_class(documents: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """The documents, unchanged, less all but one of each class of near duplicates.

    The document with the least doc_id stays; among equal ids any one does.
    Texts without words are kept, equal rows among them once.
    """
    found = near_duplicates(documents, threshold, width)
    kept = found.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_key")).alias("unnamed")).agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)), "doc_id", "text_key")).alias("first"))
    keys = kept.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key"))
    key = text_key()
    return (documents.join(keys, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & key.eqNullSafe(F.col("_kept_key")))
            .dropDuplicates(["_kept_id", "_kept_key"]).drop("_kept_id", "_kept_key"))
