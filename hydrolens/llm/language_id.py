"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Every language
gets a zstandard raw-content dictionary of sample passages; a text takes the
language whose dictionary leaves it smallest, and is rejected when the runner-up
is almost as small.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import HELD_OUT_FOLD, fold, per_text

# The fit: about SAMPLE_TEXTS passages of PASSAGE characters for each language,
# of which the first DICTIONARY_BYTES are used.
SAMPLE_TEXTS = 300
PASSAGE = 500
DICTIONARY_BYTES = 65_536

LEVEL = 6
CHUNK = 2_048
MIN_MARGIN = 0.01
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """The text in lower case with every run of other characters than letters as one space."""
    return _NOT_LETTERS.sub(" ", (text or "").lower())


def learn_dictionaries(documents: DataFrame) -> dict[str, bytes]:
    """Sample passages of each value of ``lang``, from the folds that are not held out.

    Passages start at a place given by the row's hash, so they come from all
    parts of the texts.  Rows with a null text or language are not used.
    """
    learn = documents.where((fold(F.col("doc_id")) != HELD_OUT_FOLD) & F.col("lang").isNotNull()
                            & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in learn.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_TEXTS / n)])
    order = F.xxhash64("doc_id", F.lit("passage"))
    start = F.pmod(order, F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    rows = (learn.where(F.pmod(order, F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
            .select("lang", order.alias("order"), F.substring("text", start, F.lit(PASSAGE)).alias("passage"))
            .collect())
    passages: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in sorted(rows, key=lambda r: (r["lang"], r["order"], r["passage"])):
        passages[row["lang"]].append(letters_only(row["passage"]))
    return {lang: "".join(found).encode()[:DICTIONARY_BYTES] for lang, found in passages.items()}


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of lang_pred, score and accepted for each text.

    ``score`` is how much smaller the best size is than the second, from 0 to
    1; ``accepted`` is false below ``MIN_MARGIN``.  Null texts and texts without
    a letter are ``und`` with score 0, and so is every text if no language was
    learned.  Equal sizes go to the first language by name.
    """

    def make():
        compressors = {}
        for lang, content in sorted(dictionaries.items()):
            # A dictionary needs a few bytes; spaces stand for a language without any letter.
            known = zstandard.ZstdCompressionDict(content.ljust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False)

        def predict(value: str | None) -> tuple:
            letters = letters_only(value)
            if not compressors or not any(map(str.isalpha, letters)):
                return UNKNOWN, 0.0, False
            data = letters.encode("utf-8", "replace")
            chunks = [data[at:at + CHUNK] for at in range(0, len(data), CHUNK)]
            sizes = sorted((sum(len(c.compress(chunk)) for chunk in chunks), lang)
                           for lang, c in compressors.items())
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], margin, margin >= MIN_MARGIN
        return predict

    return per_text(make, {"lang_pred": "string", "score": "double", "accepted": "boolean"})(text)
