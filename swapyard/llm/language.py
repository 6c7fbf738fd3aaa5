"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of one to so many characters are ranked.
LONGEST = 3
#: N-grams in a profile, of a language as of a document.
PROFILE = 300
#: Training documents of each language, at most.
SAMPLE = 4_000
CHAR_BITS = 21
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case form of every letter; 32 for all other characters."""
    plain = np.full(0x110000, 32, np.int64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            plain[code] = ord(char.lower()[0])
    return plain


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and their counts.  Letters are
    lower-cased, runs of anything else are one space, and an n-gram is the
    number that its characters' codes make up.  No letters give no n-grams."""
    codes = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")]
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, parts = codes, [codes[codes != 32]]
    for n in range(2, LONGEST + 1):
        grams = (grams[:-1] << CHAR_BITS) | codes[n - 1 :]
        parts.append(grams)
    return np.unique(np.concatenate(parts), return_counts=True)


def ranked(text: str) -> np.ndarray:
    """A text's most frequent n-grams, ties in the order of their codes."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> dict[str, list[int]]:
    """The n-grams of each language from the most frequent down, counted over
    whole texts of at most about ``sample`` documents per language, chosen by
    a hash of the text.  Rows without text or language teach nothing."""
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = part.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                grams, counts = gram_counts(" ".join(texts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    counts = chosen.mapInArrow(batches, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect()
    return {lang: [row.gram for row in rows] for lang, rows in groupby(best, key=lambda row: row.lang)}


def out_of_place(own: np.ndarray, profile: dict[int, int]) -> float:
    """Mean distance of a document's n-grams from their places in a profile,
    as a share of the largest possible; one that is absent is furthest."""
    return sum(abs(at - profile.get(gram, at + PROFILE)) for at, gram in enumerate(own.tolist())) / (len(own) * PROFILE)


def languages(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` (the profile at the least out-of-place
    distance, ties by name) and ``score`` (one minus that distance) of every
    whole text.  Null texts, texts without a letter and all texts if there
    are no profiles get ``und`` and 0."""
    places = {lang: {gram: at for at, gram in enumerate(grams)} for lang, grams in sorted(profiles.items())}

    def judged(text: str | None) -> tuple[str, float]:
        own = ranked(text or "")
        if not len(own) or not places:
            return UNKNOWN, 0.0
        distance, lang = min((out_of_place(own, profile), lang) for lang, profile in places.items())
        return lang, 1 - distance

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judged(text) for text in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), predicted(text_col).alias("_p")).select("doc_id", "_p.lang_pred", "_p.score")
