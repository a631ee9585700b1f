"""Documents packed into training sequences of a fixed number of tokens.

The plan is made from counts, not documents: how many pieces there are of each
length.  From the longest length on, pieces go where they leave the least room.
Sequences with equal contents are planned together, so the plan has a bounded
number of rows however many documents there are.  Each piece then takes the
slot with its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.llm.batch_encoding import blocks, encoder_for
from hydrolens.sources import fresh_table_path, write_table

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
RANK_BLOCK_TOKENS = 8_000_000


def cut_pieces(ids: np.ndarray, n_ids: np.ndarray, size: int) -> pa.Array:
    """For each document a list of its pieces (start, ids), from the joined ids of all."""
    ids = np.insert(ids, np.cumsum(n_ids), END_OF_DOCUMENT).astype("<u4")
    first = n_ids % size + 1
    n_pieces = n_ids // size + 1
    ends = np.append(0, np.cumsum(n_pieces))
    piece = np.arange(ends[-1]) - np.repeat(ends[:-1], n_pieces)
    start = np.where(piece == 0, 0, np.repeat(first, n_pieces) + (piece - 1) * size)
    length = np.where(piece == 0, np.repeat(first, n_pieces), size)
    data = pa.Array.from_buffers(pa.binary(), len(piece), [
        None, pa.py_buffer(np.append(0, 4 * np.cumsum(length)).astype(np.int32)), pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(start, pa.int64()), data], names=["start", "ids"]))


def encoded_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token ids in pieces of at most ``size``: doc_id, piece, start, length, ids, ids_crc32.

    ``ids`` holds little-endian unsigned 32-bit integers.  A document ends with
    the id 0; a null or empty text has only that.  Only documents longer than
    ``size`` are cut, and what is over goes into their first piece.
    """

    @F.arrow_udf("array<struct<start:long,ids:binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            for block in blocks(batch):
                yield cut_pieces(*encoder.encode(block), size)

    return (documents.select("doc_id", F.posexplode(cut("text")).alias("piece", "p"))
            .select("doc_id", "piece", "p.start", (F.octet_length("p.ids") / 4).cast("long").alias("length"), "p.ids",
                    F.crc32("p.ids").alias("ids_crc32")))


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts`` (length to number of pieces), longest first.

    Rows (length, first_rank, end_rank, first_sequence, per_sequence, offset):
    pieces of that length and those ranks fill sequences one after the other,
    ``per_sequence`` in each, from ``offset`` on.
    """
    plan = []
    # Runs of sequences with equal contents: (room left, first sequence, how many), by room.
    open_runs: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(open_runs, (length,))
            if at < len(open_runs):
                room, first, many = open_runs.pop(at)
            else:
                room, first = size, n_sequences
                many = -(-left // (size // length))
                n_sequences += many
            # The tightest sequence stays the tightest until it is full, so each takes all that fit.
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append((length, rank, rank + used * each, first, each, size - room))
            rank, left = rank + used * each, left - used * each
            for run in ((room - each * length, first, used), (room, first + used, many - used)):
                if run[0] and run[2]:
                    bisect.insort(open_runs, run)
    return plan


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among those of equal length.

    A length is dealt over blocks of bounded size; ranks count on from
    block to block, so no task has to hold all pieces of a frequent length.
    """
    identity = ["doc_id", "piece", "start", "ids_crc32"]
    n_blocks = pieces.groupBy("length").agg(
        F.ceil(F.sum("length") / RANK_BLOCK_TOKENS).cast("int").alias("n_blocks"))
    dealt = pieces.join(F.broadcast(n_blocks), "length").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "piece"), F.col("n_blocks")).cast("int")).drop("n_blocks")
    before = (dealt.groupBy("length", "block").agg(F.count("*").alias("n"))
              .select("length", "block", (F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n"))
                      .alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "block").orderBy(*identity)) - 1
    return dealt.withColumn("own", own).join(before, ["length", "block"]).withColumn(
        "rank", F.col("before") + F.col("own")).drop("block", "own", "before")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``encoded_pieces``, each with sequence_id and offset.

    The pieces of a sequence follow each other without a gap from offset 0 and
    have at most ``size`` tokens.  Equal documents each have a place of their
    own.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    path = fresh_table_path(spark, "pieces")
    write_table(encoded_pieces(documents, tokenizer, size), path)
    pieces = spark.read.parquet(path)
    # At most ``size`` rows reach the driver, and the plan depends on them alone.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_slots(counts, size), (
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, place long"))
    at = F.col("rank") - F.col("first_rank")
    return (ranked(pieces).join(F.broadcast(plan), "length").where("rank >= first_rank AND rank < end_rank")
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32",
                    (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("place") + at % F.col("per_sequence") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens, ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), pieces.alias("p")).select(
        "sequence_id", "n_tokens",
        F.aggregate("p", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])).alias("ids"))
