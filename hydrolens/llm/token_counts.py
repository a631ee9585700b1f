"""Token counts of whole texts without building their ids.

A text's count is the sum, over its pre-tokens, of how often each occurs times
how many pieces it has.  Within each block of documents every distinct
pre-token is counted once; its pieces are then joined to the documents'
pre-token frequencies and summed.  No rows are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.bpe import BytePairCodec, codec_for

BLOCK_CHARS = 2_000_000


def frequencies(codec: BytePairCodec, texts: list[str | None]) -> pd.DataFrame:
    """One row per text and distinct pre-token, with the pre-token's frequency."""
    found = [Counter(codec.pre_tokens(text or "")) for text in texts]
    return pd.DataFrame({
        "row": np.repeat(np.arange(len(texts)), [len(f) for f in found]),
        "pre_token": [word for f in found for word in f],
        "frequency": np.array([n for f in found for n in f.values()], np.int64)})


def count_block(codec: BytePairCodec, texts: list[str | None]) -> np.ndarray:
    """The token count of each text of a block."""
    words = frequencies(codec, texts)
    code, distinct = pd.factorize(words.pre_token)
    pieces = np.fromiter(map(codec.count_pieces, distinct), np.int64, len(distinct))
    total = np.zeros(len(texts), np.int64)
    np.add.at(total, words.row.to_numpy(), words.frequency.to_numpy() * pieces[code])
    return total


def blocks(values: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow batch in blocks of about ``BLOCK_CHARS`` characters."""
    block: list[str | None] = []
    size = 0
    for value in values:
        block.append(value.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the column ``into`` with the number of tokens of ``text``.

    Null and empty texts count 0.  A column already named ``into`` is replaced.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(tokenizer)
        for batch in batches:
            counts = [count_block(codec, block) for block in blocks(batch)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return df.withColumn(into, count(F.col(text)))
