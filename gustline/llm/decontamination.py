"""Benchmark items quoted in training documents, also with words changed.

Runs of ``SEED`` words link items to documents.  Every run of an item is a seed,
so a copy that keeps four words in a row always holds one, however often the item
is quoted elsewhere.  Where a seed meets a document, Smith-Waterman alignment of
the words around it with the item's words scores the copy, with words replaced,
added or left out.  Common phrases cost little: where too few of the item's words
occur for a copy to pass, nothing is aligned.

Documents are first held against a bit map of the items' runs, of a fixed size
whatever the benchmark's, and only those with a possible run go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.hashing import PUNCTUATION, in_slices, shingles, text_words
from gustline.llm.storage import read_table, stored

SEED = 4
BITS = 26  # the bit map has 2^26 bits, 8 MB
MISMATCH, GAP = 0.5, 0.5  # taken off for a replaced and for an added or missing word; a word kept counts 1
SHARE = 0.4  # of an item's words that a copy must score
LEAST = 8  # words that it must score, or all of a shorter item


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its score, and where it starts and ends in ``text``."""
    slope = GAP * np.arange(len(text) + 1)
    table = np.zeros((len(item) + 1, len(text) + 1))
    for i, word in enumerate(item, 1):
        above = table[i - 1]
        best = np.maximum(above - GAP, 0)
        np.maximum(best[1:], above[:-1] + np.where(text == word, 1.0, -MISMATCH), out=best[1:])
        table[i] = np.maximum.accumulate(best + slope) - slope
    i, j = np.unravel_index(int(table.argmax()), table.shape)
    score, end = float(table[i, j]), int(j)
    while i and j and table[i, j] > 0:
        here = table[i, j]
        if here == table[i - 1, j - 1] + (1.0 if item[i - 1] == text[j - 1] else -MISMATCH):
            i, j = i - 1, j - 1
        elif here == table[i - 1, j] - GAP:
            i -= 1
        else:
            j -= 1
    return score, int(j), end


def _runs(rows: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Rows (id, text_hash, text) with the hashes of their runs of words and where they stand.

    With a bit map, only runs whose bit is set, and only rows that have one.
    """
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("text", pa.string()), ("runs", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in in_slices(texts):
                keep, runs, places = [], [], []
                words, bounds = text_words(texts[lo:hi], PUNCTUATION)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]), lo):
                    s = shingles(words[a:b], SEED)
                    at = np.arange(len(s), dtype=np.int32)
                    if bitmap is not None:
                        low = s & np.uint64(2**BITS - 1)
                        at = at[(bitmap[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    if len(at):
                        keep.append(i)
                        runs.append(s[at].view(np.int64))
                        places.append(at)
                rows = batch.take(pa.array(keep, pa.int64()))
                columns = [rows.column(c).cast(schema.field(c).type) for c in ("id", "text_hash", "text")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))], schema=schema)

    return rows.select("id", "text_hash", "text").mapInArrow(found, "id bigint, text_hash bigint, text string, runs array<bigint>, places array<int>")


def _bitmap(runs: DataFrame) -> np.ndarray:
    """The low bits of all runs as a bit map, gathered in blocks of 4 KB."""
    low = runs.select(F.explode("runs").alias("run")).select((F.col("run").bitwiseAND(F.lit(2**BITS - 1)) + 1).alias("low"))
    blocks = low.groupBy(F.bitmap_bucket_number("low").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("low")).alias("bits"))
    out = np.zeros((2**BITS // 32768, 4096), dtype=np.uint8)
    for block, bits in blocks.collect():  # blocks and the positions in them count from the number 1
        out[block - 1] = np.frombuffer(bytes(bits), dtype=np.uint8)
    return out.ravel()


def _scored(pairs: DataFrame) -> DataFrame:
    """Aligns each item with the part of the text around its seeds; keeps what scores enough."""
    names = ["text_hash", "item", "score", "first_word", "end_word"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()])))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1_000):
                batch, rows = whole.slice(lo, 1_000), []
                items, item_at = text_words(batch.column("item_text").to_pylist(), PUNCTUATION)
                texts, text_at = text_words(batch.column("text").to_pylist(), PUNCTUATION)
                columns = [batch.column(c).to_pylist() for c in ("text_hash", "item", "low", "high")]
                for i, (text_hash, item, low, high) in enumerate(zip(*columns)):
                    words = items[item_at[i] : item_at[i + 1]]
                    begin = max(0, low - len(words))
                    around = texts[text_at[i] : text_at[i + 1]][begin : high + 2 * len(words)]
                    least = max(SHARE * len(words), min(LEAST, len(words)))
                    if np.isin(words, around).sum() < least:  # a copy scores no more than the words it keeps
                        continue
                    score, first, end = align(words, around)
                    if score >= least:
                        rows.append((text_hash, item, score / len(words), begin + first, begin + end))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else [pa.array([], t) for t in schema.types], schema=schema)

    return pairs.mapInArrow(aligned, "text_hash bigint, item bigint, score double, first_word bigint, end_word bigint")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text), one row per document and item.

    Returns doc_id, text_hash (of the document's text), item_id, score (the
    share of the item's words that the copy keeps, less what was changed), and
    the copy's words, from first_word up to end_word, counting from 0.  Null
    texts are empty and hold nothing; an item of fewer than ``SEED`` words is
    found only where it is the whole text.  Repeated rows are reported as often as they occur.
    """
    items = stored(_runs(benchmark.select(F.col("item_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text")), "items")
    found = stored(_runs(documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text"), _bitmap(items)), "runs")
    distinct = items.dropDuplicates(["text_hash"])
    seeds = distinct.select(F.col("text_hash").alias("item"), F.explode(F.arrays_zip("runs", "places")).alias("at")).select("item", F.col("at.runs").alias("run"), F.col("at.places").alias("place"))
    met = found.select("text_hash", F.explode(F.arrays_zip("runs", "places")).alias("at")).select("text_hash", F.col("at.runs").alias("run"), F.col("at.places").alias("at"))
    begin = F.col("at") - F.col("place")
    pairs = met.join(seeds, "run").groupBy("text_hash", "item").agg(F.min(begin).alias("low"), F.max(begin).alias("high"))
    texts = found.groupBy("text_hash").agg(F.first("text").alias("text"))
    item_texts = distinct.select(F.col("text_hash").alias("item"), F.col("text").alias("item_text"))
    leaks = stored(_scored(pairs.join(texts, "text_hash").join(item_texts, "item")), "leaks")
    named = items.select(F.col("text_hash").alias("item"), F.col("id").alias("item_id")).distinct()
    rows = found.select(F.col("id").alias("doc_id"), "text_hash")
    return rows.join(leaks, "text_hash").join(named, "item").select("doc_id", "text_hash", "item_id", "score", "first_word", "end_word")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns."""
    leaking = find_leaks(documents, benchmark).select(F.col("text_hash").alias("leaking")).distinct()
    return documents.join(leaking, F.xxhash64(documents["text"]) == F.col("leaking"), "left_anti")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark items, with the item, the score and where the copy stands."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
