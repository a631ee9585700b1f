"""Filter orders, packed sequences and periodic runs against plain loops.  All texts are made up for the tests."""

import random
import struct
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrolens.llm.batch_encoding import BatchEncoder
from hydrolens.llm.bpe import codec_for
from hydrolens.llm.columns import tokenizer_file
from hydrolens.llm.exact_convolution import block_matches, largest_code
from hydrolens.llm.filter_audit import audit_orders, failure_counts
from hydrolens.llm.packing import pack_documents, plan_slots, sequences
from hydrolens.llm.periodic_runs import find_periodic_runs, run_summaries, runs_of_texts

PATH = tokenizer_file("byte_bpe_50k.json")


def audit_documents():
    rng = random.Random(3)
    pool = [None, "", "one # two", "HELLO " * 250, " ".join(f"w{i}" for i in range(300)), "word " * 300,
            " ".join(f"W{i}" for i in range(220)) + " %", "\x0bx\x0cy\r\n" * 150]
    rows = [(i, rng.choice(pool), rng.choice(["en", "de", None, ""]), "clash") for i in range(120)]
    return rows + [rows[5], rows[5], (None, pool[4], "en", "clash"), (None, "alone", "fr", "clash")]


def expected_audit(rows, labels):
    least = {}
    for doc_id, text, _, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    failed = []
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = text.encode().split()
        fails = "".join(letter for letter, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text),
            doc_id is not None and least[text] < doc_id)) if bad)
        failed.append((lang or "", fails, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {f[0] for f in failed}:
        of_part = Counter(f[1:] for f in failed if f[0] == part)
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = dict(of_part)
            for step, letter in enumerate(order, 1):
                gone = {k: n for k, n in left.items() if letter in k[0]}
                left = {k: n for k, n in left.items() if letter not in k[0]}
                removed = sum(gone.values())
                shapley[letter] += removed
                out[part, "".join(order), step] = [
                    sum(left.values()), removed, sum(n for k, n in of_part.items() if letter in k[0]) - removed,
                    sum(n for k, n in of_part.items() if k[0] == letter),
                    sum(n for k, n in gone.items() if k[1] == 1), sum(n for k, n in gone.items() if k[2] == 1)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def test_all_filter_orders_equal_a_plain_loop(spark):
    rows = audit_documents()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 100)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string")
    marks = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(200, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = audit_orders(failure_counts(documents, marks)).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost,
                                              r.shapley) for r in found}
    assert len(found) == len(got) and got == expected_audit(rows, labels)
    assert audit_orders(failure_counts(documents.limit(0), marks)).count() == 0


def test_batches_give_the_ids_of_the_codec():
    codec, rng = codec_for(PATH), random.Random(5)
    parts = [" ", " ", "a", "it's", "the", "\n", "\t", "é", "\x85", "\x1c", "7", "!", "<|endoftext|>", "日", "überall", "x" * 60]
    texts = [None, *("".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5_000))]
    texts += ["xy" * 400, "word " * 3]
    for rows in (texts, [], [None], [""], ["a b"]):
        ids, n_ids = BatchEncoder(codec).encode(pa.array(rows, pa.string()))
        assert ids.astype("<u4").tobytes() == b"".join(map(codec.encode, rows))
        assert list(n_ids) == [len(codec.encode(text)) // 4 for text in rows]


def test_plan_fills_every_rank_once_and_no_sequence_too_far():
    rng = random.Random(2)
    for size in (7, 64):
        counts = {length: rng.randrange(1, 40) for length in range(1, size + 1) if rng.random() < 0.7}
        used, filled = defaultdict(list), Counter()
        for length, first, end, sequence, each, place in plan_slots(counts, size):
            for at in range(end - first):
                used[sequence + at // each].append((place + at % each * length, length))
            filled[length] += end - first
        assert filled == counts
        for slots in used.values():
            ends = np.cumsum([length for _, length in sorted(slots)])
            assert [at for at, _ in sorted(slots)] == [0, *ends[:-1]] and ends[-1] <= size
        assert len(used) <= 11 / 9 * -(-sum(length * n for length, n in counts.items()) // size) + 1


def test_packed_sequences_hold_every_token_once(spark):
    texts = [None, "", "short text", "word " * 700, "a b c " * 90, *["same text"] * 40]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, None, 1)],
                                      "doc_id int, text string, length int")
    packed = pack_documents(documents, PATH, size=64)
    rows = packed.collect()
    codec = codec_for(PATH)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        assert len(r.ids) == 4 * r.length <= 4 * 64
    for doc_id, text in enumerate(texts):
        whole = codec.encode(text) + struct.pack("<I", 0)
        found = sorted(pieces[doc_id], key=lambda r: (r.piece, r.sequence_id, r.offset))
        if doc_id == 0:
            assert [bytes(r.ids) for r in found] == [whole, whole]
            continue
        assert b"".join(r.ids for r in found) == whole
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        assert all(r.length == 64 for r in found[1:]) and [r.piece for r in found] == list(range(len(found)))
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append(r)
    joined = {r.sequence_id: (r.n_tokens, bytes(r.ids)) for r in sequences(packed).collect()}
    for sequence, members in by_sequence.items():
        members.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in members])
        assert [r.offset for r in members] == [0, *ends[:-1]] and ends[-1] <= 64
        assert joined[sequence] == (ends[-1], b"".join(r.ids for r in members))
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1
    assert pack_documents(documents.limit(0), PATH).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repeating_words(rng, most):
    words = []
    while len(words) < most:
        passage = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 70))]
        words += passage * rng.choice([1, 1, 2, 3, 4, 7]) + passage[:rng.randrange(len(passage) + 1)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    texts = [repeating_words(rng, rng.randrange(1, 500)) for _ in range(150)]
    texts += [[], ["x"] * 23, ["x"] * 24, ["x"] * 700, ["a", "b"] * 300, [str(i) for i in range(600)] * 4]
    found = runs_of_texts([[w.encode() for w in words] for words in texts])
    for words, runs in zip(texts, found):
        assert sorted((r["start"], r["period"], r["length"]) for r in runs) == plain_runs(words)


@pytest.mark.parametrize("size", [8, 64, 512])
def test_convolution_finds_blocks_exactly(size):
    rng = np.random.default_rng(0)
    windows = rng.integers(0, largest_code(size) + 1, (20, 2 * size)).astype(float)
    shifts = rng.integers(0, size, 20)
    blocks = np.array([row[s:s + size] for row, s in zip(windows, shifts)])
    blocks[10:, -1] = (blocks[10:, -1] + 1) % (largest_code(size) + 1)
    found = block_matches(blocks, windows)
    assert [list(np.flatnonzero(row)) for row in found] == [[s] for s in shifts[:10]] + [[]] * 10


def test_collapsed_texts_and_summaries(spark):
    verse = "to be or not to be that is"
    texts = [None, "", " \t", "no repeats here", f"start  {' '.join([verse] * 5)}\nthe end", "a " * 30 + "stop " + "b c " * 20]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = find_periodic_runs(documents).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["", "", "", "no repeats here", f"start {verse} the end", "a stop b c"]
    assert [[tuple(run) for run in r.runs] for r in rows[3:]] == [[], [(1, 40, 8)], [(0, 30, 1), (31, 40, 2)]]
    made = run_summaries(documents).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in made[3:]] == [(0, None, None, None, None), (1, 1, 40, 8, 5000), (2, 0, 30, 1, 30000)]
    digest = spark.createDataFrame([("",), ("1,40,8\n",), ("0,30,1\n31,40,2\n",)], "t string").select(F.sha2("t", 256)).collect()
    assert [r.runs_sha256 for r in made[3:]] == [d[0] for d in digest]
    assert made[0].collapsed_sha256 == digest[0][0]
    assert find_periodic_runs(documents.limit(0)).count() == 0
