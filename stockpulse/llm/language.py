"""Language of a text by how well it compresses after each language.

A language's dictionary is raw text in it. Zstandard encodes a text with each
dictionary; the language whose dictionary makes it smallest is the guess, and
the gap to the next shows how sure it is. Each different word of a text is
encoded once, in blocks, so that all of a text counts, and not only its
beginning, before it has become its own dictionary.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tables import small_side
from stockpulse.session import drop_work, save_work

#: A dictionary takes words from up to ``SAMPLES`` documents of a language, at most so many of each.
SAMPLES, SAMPLE_WORDS, DICTIONARY_BYTES = 128, 200, 64_000
BLOCK_BYTES, LEVEL = 16_384, 6
#: Share of a text's size by which the best language must win to be sure.
MARGIN = 0.01
_WORD = re.compile(r"[^\W\d_]+")


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id") -> dict[str, bytes]:
    """Sample a dictionary for every non-null language of ``docs``.

    The sample is bounded: a document's id falls in one of ``SAMPLES`` slots,
    and each slot takes the document of smallest hash. Copies count once. Every
    document gives words from all over its text, up to an equal share of the
    dictionary.
    """
    spark = docs.sparkSession
    named = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"))
    drawn, at_drawn = save_work(
        named.groupBy("lang", F.pmod("draw", F.lit(SAMPLES)).alias("slot")).agg(F.min("draw").alias("draw"))
        .select("lang", "draw"), "draws")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    step = F.ceil(F.size("words") / SAMPLE_WORDS)
    rows = named.join(small_side(drawn), ["lang", "draw"], "left_semi").select("lang", words.alias("words")).where(
        F.size("words") > 0).select("lang", F.filter("words", lambda word, i: i % step == 0).alias("words")).distinct().collect()
    drop_work(spark, at_drawn)
    texts: dict[str, list[list[str]]] = {}
    for lang, spread in rows:
        texts.setdefault(lang, []).append(spread)
    return {lang: b" ".join(_thinned(spread, DICTIONARY_BYTES // len(texts[lang])) for spread in sorted(texts[lang]))
            for lang in sorted(texts)}


def _thinned(words: list[str], size: int) -> bytes:
    """Every n-th word, so that they take up less than ``size`` bytes."""
    step = 1
    while len(text := " ".join(words[::step]).encode()) >= size and step < len(words):
        step += 1
    return text


def _encoder(dictionary: bytes):
    """Compressor that knows a dictionary."""
    import zstandard
    # Matches of three bytes count: words differ by language in short parts.
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, min_match=3, dict_size=len(dictionary), source_size=BLOCK_BYTES, write_content_size=0)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT))


def identify(dictionaries: dict[str, bytes], text: Column) -> Column:
    """Guess the language of each whole text.

    Returns a struct of ``lang``, ``score`` from 0 to 1 (a win by ``MARGIN`` is
    0.5) and ``sure``, false where the margin is narrow. A null text, one
    without a letter, or any text if there is no dictionary, is ``und``.
    Languages that compress a text equally well go to the first by name.
    """
    names = list(dictionaries)

    @F.pandas_udf("lang string, score double, sure boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        encoders = [_encoder(dictionaries[n]) for n in names]
        found = []
        for one in texts:
            words = _WORD.findall(one.lower()) if one and names else []
            if not words:
                found.append(("und", 0.0, False))
                continue
            data = f" {' '.join(dict.fromkeys(words))} ".encode()
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in encoders])
            best = int(sizes.argmin())
            other = np.delete(sizes, best).min() if len(sizes) > 1 else len(data)
            gap = max(0.0, (other - sizes[best]) / max(other, 1))
            found.append((names[best], gap / (gap + MARGIN), gap >= MARGIN))
        return pd.DataFrame(found, columns=["lang", "score", "sure"])

    return guess(text)
