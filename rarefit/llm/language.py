"""Tell the language of a text by how well it compresses with each language's dictionary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rarefit.llm.common import text_key

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Bytes compressed at a time: short enough for the dictionary to matter throughout a long text.
PIECE = 4096
#: Below this margin the text's distinct words are encoded once more, with shorter matches allowed.
LOOK_AGAIN = 0.01
#: Parts in which each language's samples are picked first, so that no task sees a whole language.
PARTS = 256
#: Texts with fewer bytes of letters hardly compress, so a narrow margin says nothing against them.
TOO_SHORT = 100


def letters_only(text: str | None) -> bytes:
    """Lower-case words of letters, one space between them; empty if there is no letter."""
    plain = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain.encode("utf-8", "replace") if any(map(str.isalpha, plain)) else b""


def fit_dictionaries(
    docs: DataFrame, learn: Column, samples: int = 600, sample_chars: int = 300
) -> dict[str, bytes]:
    """A raw-content dictionary for each language of the rows in ``learn``, the
    most frequent language first.

    A dictionary is made of ``sample_chars`` characters from each of ``samples``
    documents, which a hash of the id picks; this bounds what reaches the
    driver by the number of languages.
    """
    order = F.xxhash64("doc_id", F.lit("language"))
    start = F.pmod(order, F.greatest(F.lit(1), F.length("text") - sample_chars)).cast("int") + 1
    rows = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        F.col("lang").cast("string").alias("lang"), order.alias("order"), F.col("text").substr(start, F.lit(sample_chars)).alias("piece")
    )
    first = Window.partitionBy("lang").orderBy("order", "piece")
    first_of_part = Window.partitionBy("lang", F.pmod("order", F.lit(PARTS))).orderBy("order", "piece")
    frequent = {r.lang: -r["count"] for r in rows.groupBy("lang").count().collect()}
    rows = rows.withColumn("n", F.row_number().over(first_of_part)).where(F.col("n") <= samples)
    picked = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= samples).select("lang", "piece", "n").collect()
    out: dict[str, list[bytes]] = {}
    for r in sorted(picked, key=lambda r: (frequent[r.lang], r.lang, r.n)):
        out.setdefault(r.lang, []).append(letters_only(r.piece))
    joined = {lang: b" ".join(filter(None, pieces)) for lang, pieces in out.items()}
    return {lang: d for lang, d in joined.items() if len(d) >= 8}


def compressors(dictionaries: dict[str, bytes], level: int = 3, **finer: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries.items():
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            level, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0, **finer
        )
        d.precompute_compress(compression_params=params)
        out.append((lang, zstandard.ZstdCompressor(dict_data=d, compression_params=params)))
    return out


def encoded_sizes(plain: bytes, coders: list[tuple[str, zstandard.ZstdCompressor]]) -> np.ndarray:
    """Bytes that the whole text takes with each dictionary."""
    sizes = np.zeros(len(coders))
    for at in range(0, len(plain), PIECE):
        piece = plain[at : at + PIECE]
        sizes += [len(c.compress(piece)) for _, c in coders]
    return sizes


def closest(sizes: np.ndarray) -> tuple[int, float]:
    """The smallest encoding and by what part the next one is larger."""
    best = int(sizes.argmin())
    following = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best]
    return best, float((following - sizes[best]) / following)


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: doc_id, text_key, lang_pred, score and accepted.  The language is that
    of the smallest encoding (the more frequent one on a tie), ``und`` for null texts and texts
    without a letter, or if no language was learned.  ``score`` is 0 for those and otherwise grows from
    0.5 to 1 with the margin to the next language; ``accepted`` says that the
    margin is at least ``least_margin`` of the next encoding, or the text too short to tell.  Only doc_id and
    text are read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coders, fine = compressors(dictionaries), compressors(dictionaries, 19, min_match=3)
        for b in batches:
            rows = []
            for text in b["text"]:
                plain = letters_only(text)
                if not plain or not coders:
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                sizes = encoded_sizes(plain, coders)
                best, margin = closest(sizes)
                if margin < LOOK_AGAIN:
                    words = b" ".join(dict.fromkeys(plain.split()))
                    best, margin = closest(encoded_sizes(words, fine))
                rows.append((coders[best][0], 1 - 0.5 * float(np.exp(-20 * margin)), bool(margin >= least_margin or len(plain) < TOO_SHORT)))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            out.insert(1, "text_key", b["text_key"].to_numpy())
            yield out

    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, text_key long, lang_pred string, score double, accepted boolean")
