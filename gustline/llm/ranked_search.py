"""Ranked lexical search: the documents that score highest for each of a set of items.

A document counts for an item by the words that both hold: rare words weigh more, each
repetition adds less than the one before, and long documents need more of them.  All of this is integer arithmetic, so
scores are the same in every run.

Of a document, only the words that occur in some item matter, with their
counts, and its length.  Documents that agree in these (copies, and texts
that differ in other words only) form one class, which is scored once.  The
best classes of an item are then expanded into their members, by ascending id.

Items are taken in blocks whose words fit in a task's memory, however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.hashing import PUNCTUATION, text_slices, text_words
from gustline.llm.storage import read_table, stored

TOP = 20
BLOCK_WORDS = 1_000_000  # words of the items searched for at once
CELLS = 1 << 20  # scores held at once
SCALE = 1000
FIRST = np.iinfo(np.int64).min  # stands for a missing id, which comes before all others


@dataclass
class Items:
    """A block of items: their distinct words (sorted hashes), and for each word the items that hold it."""

    ids: list[int | None]
    words: np.ndarray
    starts: np.ndarray  # of each word's items, and the end of the last
    items: np.ndarray  # places in ``ids``, once for each time an item holds the word

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Items:
        hashes, bounds = text_words([text for _, text in rows], PUNCTUATION)
        words, at = np.unique(hashes, return_inverse=True)
        holders = np.repeat(np.arange(len(rows)), np.diff(bounds))
        order = np.argsort(at, kind="stable")
        starts = np.searchsorted(at[order], np.arange(len(words) + 1))
        return cls([i for i, _ in rows], words, starts, holders[order])


def _bags(documents: DataFrame, items: Items) -> DataFrame:
    """Per document with words: its number of words, and which of the items' words it holds how often."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("words", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    known = documents.sparkSession.sparkContext.broadcast(items.words)  # BLOCK_WORDS hashes at most

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        for batch in batches:
            lo = 0
            for texts in text_slices(batch.column("text")) if batch.num_rows else ():
                hashes, bounds = text_words(texts, PUNCTUATION)
                sizes = np.diff(bounds)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                shared = words[at] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
                # One number for document and word together, so that one sort counts all of them.
                cells, counts = np.unique(np.repeat(np.arange(len(texts)), sizes)[shared] * max(len(words), 1) + at[shared], return_counts=True)
                document, word = np.divmod(cells, max(len(words), 1))
                offsets = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32))
                columns = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (word, counts)]
                ids = batch.column("doc_id").slice(lo, len(texts)).cast(pa.int64())
                lo += len(texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *columns], schema=schema).filter(pa.array(sizes > 0))

    return documents.select("doc_id", "text").mapInArrow(bags, "doc_id bigint, n bigint, words array<int>, counts array<int>")


class Best:
    """The best classes met so far for every item: by score, then by smallest id."""

    def __init__(self, top: int):
        self.top = top
        self.item, self.score, self.first, self.key = (np.zeros(0, dtype=np.int64) for _ in range(4))

    def add(self, scores: np.ndarray, first: np.ndarray, key: np.ndarray) -> None:
        """Take in classes, one row of ``scores`` each, one column for each item."""
        least = np.ones(scores.shape[1], dtype=np.int64)
        full = np.bincount(self.item, minlength=scores.shape[1]) == self.top
        lowest = np.full(scores.shape[1], np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.item, self.score)
        least[full] = lowest[full]
        row, item = np.nonzero(scores >= least)
        item, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[row, item]])
        first, key = np.concatenate([self.first, first[row]]), np.concatenate([self.key, key[row]])
        order = np.lexsort((key, first, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[place < self.top]
        self.item, self.score, self.first, self.key = item[order], score[order], first[order], key[order]


def _class_scores(batch: pa.RecordBatch, items: Items, weights: np.ndarray) -> np.ndarray:
    """Scores of some classes (rows) for every item (columns)."""
    counts, words = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("counts", "words"))
    row = np.repeat(np.arange(batch.num_rows), batch.column("words").value_lengths().to_numpy())
    length = batch.column("m").to_numpy()[row]
    gain = weights[words] * (1_000_000_000 * counts // (SCALE * counts + 12 * length))
    holders = items.starts[words + 1] - items.starts[words]
    ends = np.cumsum(holders)
    item = items.items[np.repeat(items.starts[words] - (ends - holders), holders) + np.arange(ends[-1] if len(ends) else 0)]
    scores = np.zeros(batch.num_rows * len(items.ids), dtype=np.int64)
    np.add.at(scores, np.repeat(row, holders) * len(items.ids) + item, np.repeat(gain, holders))
    return scores.reshape(batch.num_rows, len(items.ids))


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """For each item the classes that may be among its ``top`` best: those of every task."""
    schema = pa.schema([(c, pa.int64()) for c in ("item", "score", "first", "key")])
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))  # BLOCK_WORDS numbers a part at most

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best, step = Best(top), max(1, CELLS // len(items.ids))
        for batch in batches:
            for lo in range(0, batch.num_rows, min(step, 1_000)):
                part = batch.slice(lo, min(step, 1_000))
                first = part.column("first").fill_null(int(FIRST)).to_numpy()
                best.add(_class_scores(part, items, weights), first, part.column("key").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.item, best.score, best.first, best.key)], schema=schema)

    columns = classes.select("key", "first", "m", "words", "counts")
    return columns.mapInArrow(scored, "item bigint, score bigint, first bigint, key bigint")


def _first_rows(rows: DataFrame, by: list[str], order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each group, with their ``rank``; every task passes on no more than that of a group."""
    along = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(along)).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, items: Items, top: int) -> DataFrame:
    bags = stored(_bags(documents, items), "bags")
    totals = bags.agg(F.count("*"), F.sum("n")).first()
    many, length = totals[0], totals[1] or 1
    relative = (F.lit(75) + F.expr(f"(25 * n * {many}L) div {length}L")).alias("m")
    sized = bags.where(F.size("words") > 0).select("doc_id", relative, "words", "counts")
    same = ["m", "words", "counts"]
    # Grouped by the bags themselves: the key is only a short name, and equal keys do not make a class.
    classes = sized.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("documents"))
    classes = stored(classes.withColumn("key", F.xxhash64(*same)), "classes")
    held = np.zeros(len(items.words), dtype=np.int64)
    for word, documents_with in classes.select(F.explode("words").alias("word"), "documents").groupBy("word").agg(F.sum("documents")).collect():
        held[word] = documents_with
    weights = np.array([math.floor(SCALE * math.log((2 * many + 2) / (2 * int(h) + 1))) for h in held], dtype=np.int64)

    order = [F.desc("score"), F.asc("first"), F.asc("key")]
    best = stored(_first_rows(_best_classes(classes, items, weights, top), ["item"], order, top).drop("rank"), "best-classes")
    wanted = best.select("key", "first").distinct()
    named = F.coalesce("first", F.lit(int(FIRST)))
    chosen = stored(classes.withColumn("first", named).join(wanted, ["key", "first"]).select("key", "first", *same), "chosen-classes")
    members = _first_rows(sized.join(chosen, same), ["key", "first"], [F.asc("doc_id")], top).select("key", "first", "doc_id")
    ranked = _first_rows(best.join(members, ["key", "first"]), ["item"], [F.desc("score"), F.asc("doc_id")], top)
    names = documents.sparkSession.createDataFrame(list(enumerate(items.ids)), "item bigint, item_id bigint")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank from 1, doc_id, score.

    Only documents with a score above 0 are returned; equal scores go by ascending doc_id, those without one
    first.  Null and empty texts hold no words and are never found, and items without known words find nothing.  Each
    row is a document or an item of its own, also if it repeats another.  Other columns are ignored.
    """
    spark = documents.sparkSession
    listed = items.select("item_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    blocks = (listed.agg(F.sum("size")).first()[0] or 0) // (2 * block_words) + 1  # a word and its separator take two characters at least
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for i in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in listed.where(block == i).collect()]  # bounded by the block's words
        if rows:
            found.append(_search_block(documents, Items.of(sorted(rows, key=str)), top))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
