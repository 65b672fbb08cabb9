"""Language identification by comparing the ranks of a text's most frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.folds import held_out
from ratewise.llm.text_buffer import LETTER, slices

#: Bits of a character in an n-gram's number; 0 is the edge of a word.
CHARACTER_BITS = 21


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-case letters, with a zero for everything between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where(_is_letter()[codes], codes, 0)


def _is_letter(cache: list = []) -> np.ndarray:
    if not cache:
        cache.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return cache[0]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of one to three characters, edges of words included, and how often each occurs."""
    codes = np.concatenate([[0], _letters(text), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]  # one zero between words
    pairs = codes[:-1] << CHARACTER_BITS | codes[1:]
    triples = pairs[:-1] << CHARACTER_BITS | codes[2:]
    grams = np.concatenate([codes[codes != 0], pairs, triples[codes[1:-1] != 0]])
    grams.sort()
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.diff(first, append=len(grams))


def learn_profiles(docs: DataFrame, size: int = 300, docs_per_language: int = 2000, key: str = "doc_id",
                   text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    They come from about ``docs_per_language`` rows of each language, those with the smallest hashes of their
    keys, outside the held-out fold. Rows without a language or a text are left out.
    """
    usable = docs.where(~held_out(key) & F.col(language).isNotNull() & F.col(text).isNotNull())
    share = {r[language]: docs_per_language / r["count"] for r in usable.groupBy(language).count().collect()}
    if not share:
        return {}
    known = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / 1_000_003
    sample = usable.where(place < known[F.col(language)]).select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in np.unique(names.astype(str)):
                total = {}
                for _, texts in slices(batch.column(1).filter(pa.array(names == name))):
                    for t in texts:
                        for gram, n in zip(*(x.tolist() for x in ngram_counts(t))):
                            total[gram] = total.get(gram, 0) + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(total), pa.string()), pa.array(total, pa.int64()), pa.array(total.values(), pa.int64())], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = grams.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values("rank")
    return {name: rows["gram"].to_numpy() for name, rows in top.groupby("lang")}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 300, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` of each row, from its whole text.

    Each of the text's ``size`` most frequent n-grams adds the difference between its rank and its rank in
    the language's profile, or ``size`` where the profile lacks it; the smallest sum wins, the first name among equals.
    The score is the winner's lead over the next language, as a share of the next one's distance, moved to 0.5 to 1.
    A null text, one without letters, or no profiles at all give ``und`` and score 0.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    ranks = np.full((len(grams) + 1, len(names)), -1, np.int64)
    for i, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), i] = np.arange(len(profiles[name]))

    def predict(text: str) -> tuple[str, float]:
        found, counts = ngram_counts(text)
        if not names or not (found < 1 << CHARACTER_BITS).any() or found[-1] == 0:
            return "und", 0.0
        top = np.argsort(-counts, kind="stable")[:size]
        at = np.minimum(np.searchsorted(grams, found[top]), len(grams) - 1)
        at[grams[at] != found[top]] = -1
        there = ranks[at]
        distances = np.where(there < 0, size, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distances.argmin())
        others = np.delete(distances, best)
        return names[best], 0.5 + 0.5 * float(1 - distances[best] / max(1, others.min())) if len(others) else 1.0

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [predict(t) for _, texts in slices(batch.column(1)) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())], [key, "lang_pred", "score"])

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    return rows.mapInArrow(identify, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_language(docs, learn_profiles(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
