"""Document quality by a factorisation machine.

A text becomes a sparse vector: its words, hashed into buckets and weighed by the
logarithm of their count; statistics of its structure, such as the share of capitals,
symbols or repeated lines, each as the step of a scale that it falls on; and the
table's own figures about the document, on a scale too.  The machine gives each of these features a weight and
a short vector, and every pair of features present adds the product of their vectors.  So it learns, say, that many
capitals are bad unless the text is short, without a weight for each of billions of pairs.

The sum over all pairs needs no loop over pairs: it is half of the square of
the summed vectors less the summed squares, which takes time in proportion to the features present.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.hashing import PUNCTUATION, text_slices, text_words
from gustline.llm.languages import held_out
from gustline.llm.storage import read_table, stored

WORD_BITS = 16
STEPS = 32  # of a statistic's scale
FACTORS = 8
SAMPLE = 8_000  # labelled documents to learn from, at most
EPOCHS = 12  # passes over the sample, or more if it is small:
BATCHES = 800  # gradient steps at least
BATCH = 128
RATE = 0.1
DECAY = 1e-4

NEWLINES = np.zeros(256, dtype=bool)
NEWLINES[[0x0A, 0x0D]] = True
# Kinds of bytes: small letters, capitals, digits, spaces, line breaks, punctuation of prose, other symbols, parts of non-ASCII characters.
KINDS = np.full(256, 6, dtype=np.uint8)
for _kind, _bytes in enumerate((range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), b" \t", b"\n\r", b".,;:'\"-()?!")):
    KINDS[list(_bytes)] = _kind
KINDS[0x80:] = 7
STATISTICS = 8 + 6  # shares of the kinds, and those of _statistics


@dataclass
class Features:
    """Sparse vectors: the features of row i are those from ``starts[i]`` up to ``starts[i + 1]``; every row has some."""

    starts: np.ndarray
    index: np.ndarray
    value: np.ndarray


def _scale(x: np.ndarray, most: float) -> np.ndarray:
    """The step of a scale from 0 to ``most`` that values lie on, with finer steps near 0."""
    return np.clip(np.sqrt(np.clip(x / most, 0, 1)) * (STEPS - 2), 0, STEPS - 2).astype(np.int64)


def _distinct_share(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text the share of its words (or lines) that are different ones; 1 without any."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(row[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    return np.where(sizes > 0, np.bincount(row[order][new], minlength=len(sizes)) / np.maximum(sizes, 1), 1.0)


def _statistics(texts: Sequence[str | None], words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The structure of each text, as steps of ``STATISTICS`` scales."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    kind = KINDS[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    kinds = np.bincount(np.repeat(np.arange(len(texts)) * 8, size) + kind, minlength=len(texts) * 8).reshape(-1, 8)
    lines, line_bounds = text_words(texts, NEWLINES)
    n_words, n_lines, whole = np.diff(bounds), np.diff(line_bounds), np.maximum(size, 1)
    scales = [_scale(k / whole, 1.0) for k in kinds.T]
    scales += [_scale(np.log1p(size), 20.0), _scale(np.log1p(n_words), 16.0), _scale(size / np.maximum(n_words, 1), 40.0), _scale(size / np.maximum(n_lines, 1), 2000.0)]
    scales += [_scale(_distinct_share(words, bounds), 1.0), _scale(_distinct_share(lines, line_bounds), 1.0)]
    return np.stack(scales, axis=1)


def features(texts: Sequence[str | None], figures: Sequence[np.ndarray] = ()) -> Features:
    """The feature vectors of whole texts and of further figures about them (NaN where unknown).  A null text is an empty one."""
    n = len(texts)
    words, bounds = text_words(texts, PUNCTUATION)
    buckets = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    cells, counts = np.unique((np.repeat(np.arange(n), np.diff(bounds)) << WORD_BITS) + buckets, return_counts=True)
    row, index, value = cells >> WORD_BITS, cells & ((1 << WORD_BITS) - 1), 1 + np.log(counts)
    value /= np.sqrt(np.bincount(row, value**2, minlength=n))[row]
    known = [np.where(np.isnan(f), STEPS - 1, _scale(np.log1p(np.maximum(np.nan_to_num(f), 0)), 40.0)) for f in figures]
    scales = np.column_stack([_statistics(texts, words, bounds), *known]).astype(np.int64)
    width = scales.shape[1]
    row = np.concatenate([row, np.repeat(np.arange(n), width)])
    order = np.argsort(row, kind="stable")
    index = np.concatenate([index, ((1 << WORD_BITS) + np.arange(width) * STEPS + scales).ravel()])[order]
    value = np.concatenate([value, np.full(n * width, width**-0.5)])[order]
    return Features(np.searchsorted(row[order], np.arange(n + 1)), index, value.astype(np.float32))


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features; ``scores`` gives the likelihood of label 1."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's log-odds and summed vectors, and the vectors of all its features."""
        scaled = self.vectors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.starts[:-1], axis=0)
        pairs = (total**2 - np.add.reduceat(scaled**2, x.starts[:-1], axis=0)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, x.starts[:-1]) + pairs, total, scaled

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0].astype(np.float64), -30, 30)))


def _rows(x: Features, rows: np.ndarray) -> Features:
    """Some rows of the features."""
    sizes = np.diff(x.starts)[rows]
    ends = np.cumsum(sizes)
    at = np.repeat(x.starts[rows] - (ends - sizes), sizes) + np.arange(ends[-1])
    return Features(np.concatenate([[0], ends]), x.index[at], x.value[at])


def fit(x: Features, labels: np.ndarray, size: int, seed: int = 1) -> FactorisationMachine:
    """Learn by gradient steps on small batches, each feature with a rate of its own that falls as it is seen."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    seen_weights, seen_vectors, seen_bias = np.full(size, 1e-2, np.float32), np.full((size, FACTORS), 1e-2, np.float32), 1e-2
    passes = max(EPOCHS, BATCHES * BATCH // len(labels)) if len(labels) else 0
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            rows = order[lo : lo + BATCH]
            part = _rows(x, rows)
            odds, total, scaled = model.sums(part)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff(part.starts))
            met, at = np.unique(part.index, return_inverse=True)
            by_weight = np.bincount(at, error[row] * part.value).astype(np.float32) + DECAY * model.weights[met]
            each = (error[row] * part.value)[:, None] * (total[row] - scaled)
            by_vector = np.stack([np.bincount(at, column) for column in each.T], axis=1).astype(np.float32) + DECAY * model.vectors[met]
            seen_weights[met] += by_weight**2
            seen_vectors[met] += by_vector**2
            seen_bias += float(error.sum()) ** 2
            model.weights[met] -= RATE * by_weight / np.sqrt(seen_weights[met])
            model.vectors[met] -= RATE * by_vector / np.sqrt(seen_vectors[met])
            model.bias -= RATE * float(error.sum()) / seen_bias**0.5
    return model


def _figures(batch: pa.RecordBatch, names: Sequence[str], lo: int, n: int) -> list[np.ndarray]:
    return [batch.column(c).slice(lo, n).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in names]


def learn_quality(documents: DataFrame, labels: DataFrame, figures: Sequence[str] = (), sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from documents (doc_id, text, any numeric ``figures``) and labels (doc_id, label 0 or 1).

    Up to about ``sample`` labelled documents are used, picked by a hash of their ids; only their feature vectors reach the caller.
    Rows without id or label are left out, and a repeated id counts once.  Without any labels every score is one half.
    """
    usable = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    usable = stored(usable, "labels")
    share = sample / max(usable.count(), 1)
    picked = stored(usable.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share), "picked-labels")
    rows = documents.select("doc_id", "text", *figures).join(picked, "doc_id").dropDuplicates(["doc_id"])
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.float32()), ("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            for texts in text_slices(batch.column("text")) if batch.num_rows else ():
                x = features(texts, _figures(batch, figures, lo, len(texts)))
                ids, label = (batch.column(c).slice(lo, len(texts)).cast(schema.field(c).type) for c in ("doc_id", "label"))
                lists = [pa.ListArray.from_arrays(pa.array(x.starts, pa.int32()), pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
                lo += len(texts)
                yield pa.RecordBatch.from_arrays([ids, label, *lists], schema=schema)

    table = rows.mapInArrow(described, "doc_id bigint, label float, index array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    sizes = table.column("index").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    index, value = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("index", "value"))
    x = Features(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), index.astype(np.int64), value)
    return fit(x, table.column("label").to_numpy(), (1 << WORD_BITS) + (STATISTICS + len(figures)) * STEPS)


def with_quality(documents: DataFrame, model: FactorisationMachine, figures: Sequence[str] = ()) -> DataFrame:
    """Documents with ``score``, the likelihood of label 1 by each whole text; a column of that name is replaced.

    Null and empty texts are scored as empty; repeated rows stay and score alike.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    @F.pandas_udf("double")
    def score(text, *columns):
        import pandas as pd

        lo, out = 0, [np.zeros(0)]
        for texts in text_slices(pa.array(text, pa.string(), from_pandas=True)) if len(text) else ():
            part = [c.iloc[lo : lo + len(texts)].to_numpy(np.float64, na_value=np.nan) for c in columns]
            out.append(shipped.value.scores(features(texts, part)))
            lo += len(texts)
        return pd.Series(np.concatenate(out))

    kept = documents.drop("score").columns
    return documents.select(*kept, score("text", *[F.col(c).cast("double") for c in figures]).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that learns from labelled documents not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = with_quality(documents.select("doc_id", "text", "n_chars"), learn_quality(documents, labels, ["n_chars"]), ["n_chars"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
