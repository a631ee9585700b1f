"""Byte-pair encoding by forced-boundary splitting.

A merge joins two neighbouring bytes only if that byte pair occurs inside some
vocabulary token.  Every other pair is a certain cut: the fragments between
cuts are encoded on their own and their ids concatenated, which gives the same
ids as encoding the whole word and lets short fragments be reused.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The split pattern of byte-level vocabularies: contractions, words, numbers, signs, spaces.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same split for texts of characters up to U+00FF, at half the time: their
# letters, numbers and spaces by range.
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_PATTERN = re.compile(
    rf" ?[{_L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")

CACHED_WORDS = 100_000
LONG_FRAGMENT = 48


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_words(text: str) -> list[str]:
    """The pieces within which merges stay."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD_PATTERN.findall(text)
    return LATIN_PATTERN.findall(text)


class BytePairCodec:
    """Encodes and decodes with a byte-level vocabulary file of the tokenizers format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        ids = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.tokens = {i: token for token, i in ids.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.specials.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for merge in spec["model"]["merges"]:
            left, right = (bytes(alphabet[c] for c in part)
                           for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.ranks.setdefault((ids[left], ids[right]), len(self.merged))
            self.merged.append(ids[left + right])
        self.joined = {token[i:i + 2] for token in ids for i in range(len(token) - 1)}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None
        # Words seen of late, and those before them: common words never leave.
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.special_ids = {t: struct.pack("<I", i) for t, i in self.specials.items()}

    def fragments(self, word: bytes) -> Iterator[bytes]:
        """The word cut wherever two neighbouring bytes never meet inside a token."""
        begin = 0
        for at in range(1, len(word)):
            if word[at - 1:at + 1] not in self.joined:
                yield word[begin:at]
                begin = at
        yield word[begin:]

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none applies."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > LONG_FRAGMENT:
            return self._encode_long(ids)
        rank_of, never = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            ids[at:at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _encode_long(self, ids: list) -> list[int]:
        """The same merges over a linked list and a heap, in n log n steps."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = (ids[at], ids[after[at]])
                if pair in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], at, *pair))

        for at in range(len(ids) - 1):
            offer(at)
        while queue:
            rank, at, left, right = heapq.heappop(queue)
            other = after[at]
            if ids[at] != left or other < 0 or ids[other] != right:
                continue
            ids[at], ids[other], after[at] = self.merged[rank], None, after[other]
            if after[at] >= 0:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return [i for i in ids if i is not None]

    def encode_word(self, word: str) -> bytes:
        """The ids of one piece of the split pattern, as little-endian unsigned 32-bit integers."""
        found = self.words.get(word)
        if found is None:
            found = self.earlier.get(word) or self.special_ids.get(word)
            if found is None:
                ids = [i for part in self.fragments(word.encode()) for i in self.encode_fragment(part)]
                found = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= LONG_FRAGMENT:
                self.words[word] = found
            if len(self.words) >= CACHED_WORDS:
                self.words, self.earlier = {}, self.words
        return found

    def pre_tokens(self, text: str) -> list[str]:
        """The special tokens and words that a text consists of, in order."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        return [word for at, part in enumerate(parts)
                for word in ([part] if at % 2 else split_words(part))]

    def count_pieces(self, word: str) -> int:
        """How many tokens a pre-token has."""
        return len(self.encode_word(word)) // 4

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers; null gives none."""
        return b"".join(map(self.encode_word, self.pre_tokens(text or "")))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=4)
def codec_for(path: str) -> BytePairCodec:
    """One codec for each worker process and file, so that its word cache outlives a task."""
    return BytePairCodec(path)


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the token ids of ``text``.

    Null and empty texts give an empty array.  A column already named ``ids``
    is replaced; rows are neither dropped nor merged.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(tokenizer)
        for batch in batches:
            rows = [codec.encode(value.as_py()) for value in batch]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return df.withColumn(ids, encode(F.col(text)))


def decoded_text(ids: str, tokenizer: str) -> Column:
    """The text that the token ids of a column stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        codec = codec_for(tokenizer)
        flat, ends = np.asarray(batch.values), np.asarray(batch.offsets)
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(F.col(ids))


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that token ids stand for; null ids give an empty text."""
    return df.withColumn(text, decoded_text(ids, tokenizer))


@F.arrow_udf(StringType())
def ids_sha256(batch: pa.Array) -> pa.Array:
    """Lowercase hex SHA-256 of token ids written as little-endian unsigned 32-bit integers."""
    flat = np.asarray(batch.values, "<u4")
    ends = np.asarray(batch.offsets)
    return pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())
