"""Language identification by mixture inference.

Each language has a distribution over character n-grams, learned from labelled
documents.  A document is taken as a mixture of languages.  Expectation-
maximisation estimates their shares: each n-gram is divided among the languages
in proportion to share times likelihood, and the shares are the averages of
these parts.  Starting from all languages, the one with the least share is left
out as long as that costs less likelihood than the penalty for a further
language saves, so a text in one language is not explained by traces of others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import read_table, stored

BITS = 14
BUCKETS = 1 << BITS
LONGEST = 3  # characters of an n-gram
# Labelled documents of each language that the model learns from, at most.
SAMPLE = 3_000
ROUNDS = 20
UNDETERMINED = "und"
_SPACE = np.array([32], dtype=np.uint32)
_FACTOR = np.uint32(0x9E3779B1)


def ngram_buckets(text: str) -> np.ndarray:
    """Hash bucket of every n-gram of letters and single spaces of a text, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    # Digits and ASCII punctuation separate words like spaces do.
    letters = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xAA), codes, np.uint32(32))
    space = letters == 32
    letters = np.concatenate([_SPACE, letters[~(space & np.roll(space, 1))], _SPACE])
    parts, h = [], np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        h = (h[: len(letters) - n + 1] ^ letters[n - 1 :]) * _FACTOR
        h ^= h >> np.uint32(15)
        parts.append((h * _FACTOR) >> np.uint32(32 - BITS))
    return np.concatenate(parts)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, and for every n-gram bucket its likelihood in each."""

    languages: list[str]
    likelihood: np.ndarray

    def shares(self, text: str) -> dict[str, float]:
        """The languages of a text with their shares, by mixture inference; empty without letters or languages."""
        if not self.languages or not has_letter(text):
            return {}
        counts = np.bincount(ngram_buckets(text), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        counts, likelihood = counts[seen].astype(np.float32), self.likelihood[seen]
        # N-grams of several lengths overlap: a text holds about this many independent ones.
        size = counts.sum() / LONGEST
        penalty = 0.5 * np.log(size + 1) * LONGEST

        chosen = np.arange(len(self.languages))
        share, fit = _mixture(counts, likelihood)
        while len(chosen) > 1:
            rest = np.delete(np.arange(len(chosen)), np.argmin(share))
            less, less_fit = _mixture(counts, likelihood[:, chosen[rest]], share[rest])
            if fit - less_fit > penalty:
                break
            chosen, share, fit = chosen[rest], less, less_fit
        return {self.languages[i]: float(s) for i, s in zip(chosen, share)}

    def best(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share, and its share; ties go to the first by name."""
        shares = self.shares(text or "")
        if not shares:
            return UNDETERMINED, 0.0
        language = max(sorted(shares), key=shares.get)
        return language, min(1.0, shares[language])


def _mixture(counts: np.ndarray, likelihood: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Shares of the languages that best explain the counts, and the log-likelihood reached."""
    n = likelihood.shape[1]
    if n == 1:
        return np.ones(1), float(counts @ np.log(likelihood[:, 0]))
    share = np.full(n, 1 / n, dtype=np.float32) if start is None else (start + np.float32(1e-6)) / (start + np.float32(1e-6)).sum()
    size = counts.sum()
    for _ in range(ROUNDS):
        after = share * ((counts / (likelihood @ share)) @ likelihood) / size
        moved, share = np.abs(after - share).max(), after
        if moved < 2e-3:
            break
    return share, float(counts @ np.log(likelihood @ share))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from labelled documents (doc_id, text, lang): up to about ``sample`` of each language, picked by a hash of id and text.

    Rows without text or language are left out.  Only n-gram counts, of a fixed
    number a language, reach the caller.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # Written first: Spark then sees how small it is, and the texts are not shuffled by language.
    sizes = stored(usable.groupBy("lang").count(), "language-sizes")
    # The hash spreads documents evenly over the unit interval, so its first part is a sample of known size.
    # With the id in it, copies of one text are not all picked or all left out.
    picked = usable.join(sizes, "lang").where((F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5) * F.col("count") < sample).select("lang", "text")
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("count", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                sums.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                sums[lang] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])], schema=schema)

    totals = picked.mapInArrow(count, "lang string, bucket int, count bigint").groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[totals["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), totals["bucket"].to_numpy(int)] += totals["count"].to_numpy()
    likelihood = (table / table.sum(axis=1, keepdims=True)).T
    return LanguageModel(languages, np.ascontiguousarray(likelihood, dtype=np.float32))


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Documents with lang_pred and score: the main language of each whole text and its share.

    ``und`` and 0 where the text is null or has no letter.  Columns of these names are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)  # a fixed number of likelihoods a language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shipped.value.best(t) for t in texts], columns=["lang_pred", "score"])

    kept = documents.drop("lang_pred", "score").select(F.struct("*").alias("row"))
    # Marked so that Spark predicts once, also where the caller both filters by the language and keeps it.
    once = predict.asNondeterministic()
    return kept.withColumn("language", once(f"row.{text}")).select("row.*", "language.*")


def held_out(doc_id: str = "doc_id"):
    """A third of documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learns from the documents not held out."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.where(~held_out()))
    return with_language(documents.select("doc_id", held_out().alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
