"""Byte-pair encoding of many texts at once, on whole arrays.

What stands between two spaces occurs again and again, so each distinct one is
encoded once for a block of texts.  Its merges are applied to all words
together: each round makes the next merge of every word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hydrolens.llm.bpe import BytePairCodec, codec_for, split_words

BLOCK_BYTES = 8_000_000
LONG_WORD = 200


def gathered(flat: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with the numbers ``chosen``, joined; ``size`` has the length of each stretch."""
    begin = (np.cumsum(size) - size)[chosen]
    taken = size[chosen]
    return flat[np.repeat(begin - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]


class BatchEncoder:
    """Gives the ids that the codec gives, faster for many texts."""

    def __init__(self, codec: BytePairCodec):
        self.codec = codec
        pairs = np.array([left << 32 | right for left, right in codec.ranks])
        order = np.argsort(pairs)
        self.never = len(codec.merged)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array(list(codec.ranks.values()))[order], self.never)
        self.merged = np.array(codec.merged)
        self.byte_ids = np.array(codec.byte_ids)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.never)

    def encode_words(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of the split pattern, given as joined bytes and the length of each; the same of their ids."""
        word, ids = np.arange(len(size)), self.byte_ids[data]
        rank = np.full(len(ids), self.never)
        rank[:-1] = self._rank(ids[:-1], ids[1:])
        rank[np.cumsum(size) - 1] = self.never  # a word's last id has no partner
        done = [(word[:0], size[:0], ids[:0])]
        while len(word):
            best = np.minimum.reduceat(rank, np.cumsum(size) - size)
            ended = best == self.never
            if ended.any():
                ready, stays = np.repeat(ended, size), ~ended
                done.append((word[ended], size[ended], ids[ready]))
                ids, rank, word, size, best = ids[~ready], rank[~ready], word[stays], size[stays], best[stays]
            if not len(word):
                break
            owner = np.repeat(np.arange(len(word)), size)
            at = np.flatnonzero(rank == best[owner])
            at = at[np.diff(owner[at], prepend=-1) > 0]  # the leftmost of each word
            ids[at] = self.merged[best]
            last = np.append(owner[1:] != owner[:-1], True)[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, rank, owner = ids[keep], rank[keep], owner[keep]
            at -= np.arange(len(at))
            rank[at] = self.never
            inner = at[~last]
            rank[inner] = self._rank(ids[inner], ids[inner + 1])
            after = at[(at > 0) & (owner[at - 1] == owner[at])]
            rank[after - 1] = self._rank(ids[after - 1], ids[after])
            size = size - 1
        word, size, ids = map(np.concatenate, zip(*done))
        order = np.argsort(word)
        return gathered(ids, size, order), size[order]

    def encode_spaced(self, spaced: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of strings without spaces that each follow a space, and how many each has."""
        # A space begins a new piece, so the pieces of all strings can be split off together.
        pieces = pa.array(split_words(" " + " ".join(spaced)) if spaced else [], pa.string())
        coded = pieces.dictionary_encode()
        words = coded.dictionary
        size = pc.binary_length(words).to_numpy().astype(np.int64)
        long = np.flatnonzero(size > LONG_WORD)
        ids, n_ids = self.encode_words(
            np.frombuffer("".join(words.filter(pa.array(size <= LONG_WORD)).to_pylist()).encode(), np.uint8), size[size <= LONG_WORD])
        if len(long):
            alone = [np.frombuffer(self.codec.encode_word(words[at].as_py()), "<u4") for at in long.tolist()]
            order = np.argsort(np.concatenate([np.flatnonzero(size <= LONG_WORD), long]))
            n_ids = np.concatenate([n_ids, list(map(len, alone))])
            ids, n_ids = gathered(np.concatenate([ids, *alone]), n_ids, order), n_ids[order]
        code = coded.indices.to_numpy()
        first = np.flatnonzero(pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False))
        return gathered(ids, n_ids, code), np.add.reduceat(n_ids[code], first) if len(first) else n_ids[code]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Joined token ids of whole texts, and how many each has; a null text has none."""
        texts = pc.fill_null(texts, "")
        parts = pc.split_pattern(texts, " ")
        begin = np.asarray(parts.offsets)[:-1] - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        code, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        # More space after a space joins pieces, and special tokens are no words: such texts are encoded alone.
        plain = np.array([s != "" and not s[0].isspace() for s in distinct], bool)
        n_ids = np.zeros(len(distinct), np.int64)
        ids = np.zeros(0, np.int64)
        groups = [[s.isascii() for s in distinct]]
        for wanted in (True, False):
            chosen = np.flatnonzero(plain & (np.array(groups[0], bool) == wanted))
            groups.append(chosen)
            found, n_ids[chosen] = self.encode_spaced([distinct[at] for at in chosen.tolist()])
            ids = np.concatenate([ids, found])
        place = np.concatenate([*groups[1:], np.flatnonzero(~plain)])
        number = np.argsort(place)
        irregular = ~plain[code]
        irregular[begin] = False
        alone = np.add.reduceat(irregular, begin) > 0 if len(begin) else np.zeros(0, bool)
        for special in self.codec.specials:
            alone |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        starts = [np.frombuffer(self.codec.encode(texts[at].as_py() if whole else distinct[first]), "<u4")
                  for at, (whole, first) in enumerate(zip(alone.tolist(), code[begin].tolist()))]
        code = number[code]
        parted = np.diff(begin, append=len(code))
        code[np.repeat(alone, parted)] = len(distinct)  # has no ids
        code[begin] = len(distinct) + 1 + np.arange(len(begin))
        sizes = np.concatenate([n_ids[place], [0], list(map(len, starts))]).astype(np.int64)
        joined = gathered(np.concatenate([ids, *starts]), sizes, code)
        return joined, np.add.reduceat(sizes[code], begin) if len(begin) else begin


@functools.lru_cache(maxsize=4)
def encoder_for(path: str) -> BatchEncoder:
    """One encoder for each worker process and vocabulary file."""
    return BatchEncoder(codec_for(path))


def blocks(texts: pa.Array) -> list[pa.Array]:
    """The texts of an Arrow batch in blocks of about ``BLOCK_BYTES``."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]
