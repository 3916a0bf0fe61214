"""Documents whose sets of word shingles overlap, by set-relation skipping.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Equal sets are handled as one.  The others meet in an inverted
index, which holds for each set a few shingles, rare ones first: so many that
any linked set shares one of them, or up to four if the sets are large.

Two relations between sets keep work away from the long lists that groups of
near copies leave in the index:

* Lists are cut into blocks by position.  Sets whose first common shingle has r
  and s shingles from it to the end of either set can only link if neither
  exceeds the other by more than the threshold allows, so a block meets only itself
  and the blocks beside it, and all others are skipped.
* Each list has a pivot.  The others are compared with it, and a set near its
  pivot is from then on known by the shingles in which the two differ.  Whether
  two such sets link follows from their differences: if neither set has a
  shingle of the other's difference, both link to the pivot or not to each
  other.  So only differences are indexed and compared, not the sets, and not
  at all between sets that the pivot already joins.

Sets near different pivots are compared in full where their lists' blocks meet.

Most sets that meet do so by chance, the more of them the larger the index.  So each set
has a short row of bits, by which two sets differ in at least so many shingles as their
bits differ.  Only texts of sets that may still be near are fetched and compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.hashing import mix, shingles, text_slices, text_words
from gustline.llm.storage import components, passing_folder, read_table, stored

# Shingles are counted in this many groups of equal hash bits, a table of 1 MB however many there are.
COUNTED_BITS = 18


def meetings(n: int) -> int:
    """In how many index lists a set of n shingles meets any linked one."""
    return 1 + min(n // 30, 3)


def _met_enough(lists: Column, a: Column, b: Column) -> Column:
    """Whether sets of a and b shingles met in enough lists to be linked."""
    return lists > F.least(F.floor(a / 30), F.floor(b / 30), F.lit(3))


def _bits(s: np.ndarray) -> np.ndarray:
    """For each of at least len(s) places, whether an odd number of the set's shingles fall on it; 64 places a number."""
    size = 64 << ((len(s) - 1) // 64).bit_length() if len(s) else 64
    odd = np.bincount((s & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _least_difference(x: Column, y: Column) -> Column:
    """In how many shingles two sets with these bits differ at least; 0 if one has over twice as many bits."""

    def differing(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda a, b: a.bitwiseXOR(b))

    def halved(bits: Column, size: Column) -> Column:
        return F.when(F.size(bits) == size, bits).otherwise(differing(F.slice(bits, F.lit(1), size), F.slice(bits, size + 1, size)))

    size = F.least(F.size(x), F.size(y))
    odd = F.aggregate(differing(halved(x, size), halved(y, size)), F.lit(0), lambda n, word: n + F.bit_count(word))
    return F.when(F.greatest(F.size(x), F.size(y)) <= size * 2, odd).otherwise(0)


@dataclass(frozen=True)
class Likeness:
    """Sets of ``words``-word shingles, linked at a Jaccard similarity of ``percent`` or more."""

    words: int
    percent: int

    def links(self, shared: Column, a: Column, b: Column) -> Column:
        """Whether sets of a and b shingles link when they share so many."""
        return shared * 100 >= (a + b - shared) * self.percent

    def may_link(self, difference: Column, a: Column, b: Column) -> Column:
        """Whether sets of a and b shingles can link when they differ in at least so many."""
        return self.links((a + b - difference) / 2, a, b)

    def prefix(self, n: int) -> int:
        """How many of a set's n shingles to index so that linked sets share ``meetings`` of them."""
        return n - -(-n * self.percent // 100) + meetings(n) if n else 0


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for some in text_slices(texts):
        words, bounds = text_words(some)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(shingles(words[a:b], k))


def _set_id(s: np.ndarray) -> np.uint64:
    """A hash of a set, the same for equal sets."""
    return mix(np.array([np.add.reduce(s, dtype=np.uint64) + np.uint64(len(s))]))[0]


def _group(shingle: np.ndarray) -> np.ndarray:
    """The group that a shingle is counted in."""
    return (shingle >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _describe_sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """A row (doc_id, n, id, bits) for each document, and a row (part, count) for each group of shingles that a task met."""
    schema = pa.schema([(c, pa.list_(pa.int64()) if c == "bits" else pa.int64()) for c in ("doc_id", "n", "id", "bits", "part", "count")])
    counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
    for batch in batches:
        n, ids, bits = [], [], []
        for s in _sets(batch.column("text"), k):
            n.append(len(s))
            ids.append(_set_id(s))
            bits.append(_bits(s))
            np.add.at(counts, _group(s), 1)
        none = pa.nulls(len(n), pa.int64())
        arrays = [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(bits, schema.field("bits").type), none, none]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    met = np.flatnonzero(counts)
    none = pa.nulls(len(met), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(met), schema.field("bits").type), pa.array(met), pa.array(counts[met])], schema=schema)


def _index(documents: DataFrame, like: Likeness, counts: np.ndarray) -> DataFrame:
    """The inverted index: (shingle, id, n, rest); no more than ``rest`` shared shingles are possible from this one on.

    Sets list their shingles by the count of their group, which puts common ones last.
    """
    schema = pa.schema([pa.field(c, pa.int64(), nullable=False) for c in ("shingle", "id", "n", "rest")])
    shared = documents.sparkSession.sparkContext.broadcast(counts)  # of a fixed size

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 2_000):
                parts = []
                for s in _sets(batch.column("text").slice(lo, 2_000), like.words):
                    size = like.prefix(len(s))
                    row = np.empty((4, size), dtype=np.int64)
                    row[0] = s[np.argsort(shared.value[_group(s)], kind="stable")[:size]].view(np.int64)
                    row[1], row[2], row[3] = _set_id(s).view(np.int64), len(s), len(s) - np.arange(size) + meetings(len(s)) - 1
                    parts.append(row)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], schema=schema)

    return documents.select("text").mapInArrow(postings, "shingle bigint not null, id bigint not null, n bigint not null, rest bigint not null")


def _compare(pairs: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """For pairs of set ids (a, b): their sizes, what they share, and the shingles that b has added and is missing.

    ``added`` and ``missing`` are null when they number more than b's shingles.
    """
    lists = [(c, pa.list_(pa.int64())) for c in ("added", "missing")]
    schema = pa.schema([(c, pa.int64()) for c in ("a", "b", "n_a", "n_b", "shared")] + lists)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1_000):
                batch = whole.slice(lo, 1_000)
                sides = []
                for side in ("text_a", "text_b"):
                    coded = batch.column(side).dictionary_encode()
                    sets = list(_sets(coded.dictionary, like.words))
                    sides.append([sets[i] for i in coded.indices.to_pylist()])
                shared, added, missing = [], [], []
                for x, y in zip(*sides):
                    more, less = np.setdiff1d(y, x, assume_unique=True), np.setdiff1d(x, y, assume_unique=True)
                    near = len(more) + len(less) < len(y)
                    shared.append(len(y) - len(more))
                    added.append(more.view(np.int64) if near else None)
                    missing.append(less.view(np.int64) if near else None)
                sizes = [pa.array([len(s) for s in side], pa.int64()) for side in sides]
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *sizes, pa.array(shared, pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in (added, missing))], schema=schema)

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compared, "a bigint, b bigint, n_a bigint, n_b bigint, shared bigint, added array<bigint>, missing array<bigint>")


def _perhaps_near(pairs: DataFrame, sets: DataFrame, near: Callable[[Column], Column]) -> DataFrame:
    """The pairs (a, b) of set ids that are near by the least number of shingles in which they differ."""
    a = sets.select(F.col("id").alias("a"), F.col("bits").alias("bits_a"))
    b = sets.select(F.col("id").alias("b"), F.col("bits").alias("bits_b"))
    return pairs.join(a, "a").join(b, "b").where(near(_least_difference(F.col("bits_a"), F.col("bits_b")))).select("a", "b")


def _only_marked(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with a wanted doc_id, and few others, found without a shuffle.

    Each wanted doc_id marks one of 2**24 places, which every task gets as a table of a fixed size.
    """
    place = F.xxhash64("doc_id")
    group, mark = F.shiftrightunsigned(place, 64 - COUNTED_BITS), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    marks = wanted.groupBy(group.alias("group")).agg(F.bit_or(mark).alias("marks"))
    return documents.withColumn("group", group).join(F.broadcast(marks), "group").where(F.col("marks").bitwiseAND(mark) != 0).drop("group", "marks")


def _set_texts(documents: DataFrame, sets: DataFrame, pairs: DataFrame, like: Likeness) -> DataFrame:
    """One text for each set of the given pairs, (id, text): that of the smallest doc_id."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = sets.join(ids, "id").select("id", F.col("first").alias("doc_id"))
    schema = pa.schema([("id", pa.int64()), ("text", pa.string()), ("made", pa.int64())])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.array([_set_id(s) for s in _sets(texts, like.words)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts, pa.array(found.view(np.int64))], schema=schema)

    rows = _only_marked(documents.select("doc_id", "text"), wanted).join(wanted, "doc_id").select("id", "text")
    # Rows that repeat a doc_id may hold another text; the set's own is kept.
    return rows.mapInArrow(made, "id bigint, text string, made bigint").where("id = made").dropDuplicates(["id"]).select("id", "text")


def jaccard_components(documents: DataFrame, like: Likeness) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id, the smallest doc_id that links lead to.

    Words are runs of non-space characters, A-Z in lower case.  A text shorter
    than a shingle is one shingle; a null text or one without words is an empty
    set, linked with nothing.  Rows without a doc_id link with nothing and
    have no component.  Repeated rows are returned as often as they occur.
    """
    documents = documents.select("doc_id", "text")
    k = like.words
    columns = "doc_id bigint, n bigint, id bigint, bits array<bigint>, part bigint, count bigint"
    described = stored(documents.mapInArrow(lambda batches: _describe_sets(batches, k), columns), "sets")
    sets = described.where("n is not null").select("doc_id", "n", "id", "bits")
    known = sets.where("doc_id is not null and n > 0")
    counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
    for part, count in described.where("part is not null").groupBy("part").agg(F.sum("count")).collect():
        counts[part] = count

    index = _index(documents.where("doc_id is not null"), like, counts).repartition("shingle")
    # Whole postings, so that this and the join below read one and the same shuffle.
    posting = F.struct("id", "n", "rest")
    ends = index.groupBy("shingle").agg(F.min(posting).alias("low"), F.max(posting).alias("high"), F.count(F.lit(1)).alias("postings"))
    # Most lists hold two sets that met by chance, of which many are too unlike in size or place to link.
    possible = like.links(F.least("low.rest", "high.rest"), F.col("low.n"), F.col("high.n"))
    met = ends.where((F.col("low.id") != F.col("high.id")) & ((F.col("postings") > 2) | possible)).select("shingle")
    with passing_folder(documents.sparkSession, "set-join") as folder:
        firsts = stored(known.groupBy("id").agg(F.min("doc_id").alias("first"), F.first("bits").alias("bits")), "firsts", folder)
        lists = stored(index.join(met, "shingle").distinct().join(firsts.select("id", "first"), "id"), "lists", folder)
        roots = components(_links(documents, firsts, lists, like, folder)).select(F.col("node").alias("id"), "root")
    grouped = known.groupBy("id").agg(F.min("doc_id").alias("first")).join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("id", "component_id")
    return sets.join(members, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def _links(documents: DataFrame, sets: DataFrame, lists: DataFrame, like: Likeness, folder: str) -> DataFrame:
    """Enough linked pairs of set ids (a, b) to join all sets that links join; tables on the way go to ``folder``."""

    def compare(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs", folder)
        return _compare(pairs, stored(_set_texts(documents, sets, pairs, like), f"{name}-texts", folder), like)

    pivots = lists.groupBy("shingle").agg(F.min(F.struct("first", F.col("id").alias("a"), F.col("n").alias("n_a"))).alias("pivot")).select("shingle", "pivot.a", "pivot.n_a")
    similar_size = F.least("n", "n_a") * 2 >= F.greatest("n", "n_a")
    to_pivot = lists.join(pivots, "shingle").where((F.col("id") != F.col("a")) & similar_size)
    to_pivot = to_pivot.groupBy("a", F.col("id").alias("b"), "n_a", "n").count().where(_met_enough(F.col("count"), F.col("n_a"), F.col("n")))
    # Unlike sets gain nothing from a pivot: their bits differ in nearly half as many places as they have shingles, or more.
    worthwhile = _perhaps_near(to_pivot, sets, lambda d: (d * 3 <= F.least("n_a", "n")) | like.may_link(d, F.col("n_a"), F.col("n")))
    compared = stored(compare(worthwhile, "pivot"), "compared", folder)
    linked = compared.where(like.links(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b")

    # Each set's home is the pivot that it differs from least; pivots that are homes are their own.
    nearest = compared.where("added is not null").groupBy("b").agg(F.min(F.struct((F.size("added") + F.size("missing")).alias("d"), F.col("a"))).alias("near")).select("b", F.col("near.a").alias("a"))
    homes = nearest.select(F.col("a").alias("id")).distinct()
    near = stored(compared.join(nearest, ["a", "b"]).join(homes.withColumnRenamed("id", "b"), "b", "left_anti"), "near", folder)
    linked = linked.unionByName(_linked_near_pivots(near, like))

    found = components(linked).select(F.col("node").alias("id"), "root")
    home = near.select(F.col("b").alias("id"), F.col("a").alias("home"))
    placed = stored(
        lists.join(home, "id", "left").join(found, "id", "left").select(
            "shingle", "id", "n", "rest", F.coalesce("home", "id").alias("home"), F.coalesce("root", "id").alias("root")
        ),
        "placed",
        folder,
    )
    across = _perhaps_near(_met_across(placed, like), sets, lambda d: like.may_link(d, F.col("n_a"), F.col("n_b")))
    return linked.unionByName(compare(across, "across").where(like.links(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b"))


def _linked_near_pivots(near: DataFrame, like: Likeness) -> DataFrame:
    """Links between sets of one home that the home itself does not join, from their differences.

    Let x be such a set and y another.  To link, they must make up for x's distance from the
    home with differences in common.  Either both have added the same shingle, or
    missing ones alone suffice, for which y has to be shorter than the home by what x's distance exceeds the limit.
    """
    home = near.withColumns({"d": F.size("added") + F.size("missing"), "joined": like.links(F.col("shared"), F.col("n_a"), F.col("n_b"))})

    def side(name: str, shingles: str) -> DataFrame:
        return home.select(
            "a", "n_a", F.explode(shingles).alias("shingle"), *[F.col(c).alias(f"{c}_{name}") for c in ("d", "joined")], F.col("b").alias(name), F.col("n_b").alias(f"n_{name}")
        )

    once = (F.col("x") != F.col("y")) & (F.col("joined_y") | (F.col("x") < F.col("y")))
    limit = (F.col("n_x") + F.col("n_y")) * (100 - like.percent) / (100 + like.percent)
    shorter = (F.col("n_a") - F.col("n_y") >= F.col("d_x") - limit) & (F.col("n_a") - F.col("n_x") >= F.col("d_y") - limit)
    keys = ["a", "n_a", "shingle"]
    by_added = side("x", "added").where("not joined_x").join(side("y", "added"), keys).where(once)
    by_missing = side("x", "missing").where("not joined_x").join(side("y", "missing").where("n_y < n_a"), keys).where(once & shorter)
    pairs = by_added.select("x", "y").union(by_missing.select("x", "y")).distinct()

    x = home.select(F.col("b").alias("x"), F.col("n_b").alias("n_x"), F.col("d").alias("d_x"), F.col("added").alias("added_x"), F.col("missing").alias("missing_x"))
    y = home.select(F.col("b").alias("y"), F.col("n_b").alias("n_y"), F.col("d").alias("d_y"), F.col("added").alias("added_y"), F.col("missing").alias("missing_y"))
    common = F.size(F.array_intersect("added_x", "added_y")) + F.size(F.array_intersect("missing_x", "missing_y"))
    shared = (F.col("n_x") + F.col("n_y") - F.col("d_x") - F.col("d_y") + common * 2) / 2
    return pairs.join(x, "x").join(y, "y").where(like.links(shared, F.col("n_x"), F.col("n_y"))).select(F.col("x").alias("a"), F.col("y").alias("b"))


def _met_across(placed: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (a, b, n_a, n_b) of sets of different homes not joined so far, which met often enough in their lists' blocks."""
    block = F.floor(F.log("rest") / math.log(31 / 30 * 1.0001 * 100 / like.percent)).cast("int")
    blocks = placed.withColumn("block", block)
    # Most sets of a list have the home of its first; one of each pair has another.
    main = placed.groupBy("shingle").agg(F.mode("home", True).alias("main"), F.min("home").alias("low"), F.max("home").alias("high")).where("low != high")
    few = blocks.join(main.select("shingle", "main"), "shingle").where("home != main")
    few = few.withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    x = few.select("shingle", "block", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"), F.col("home").alias("home_a"), F.col("root").alias("root_a"))
    reach = F.least("rest", "rest_a")
    possible = like.links(reach, F.col("n"), F.col("n_a"))
    a_first = F.col("a") < F.col("id")
    return (
        x.join(blocks, ["shingle", "block"])
        .where((F.col("home") != F.col("home_a")) & (F.col("root") != F.col("root_a")) & possible)
        .groupBy(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b"), F.when(a_first, F.col("n_a")).otherwise(F.col("n")).alias("n_a"), F.when(a_first, F.col("n")).otherwise(F.col("n_a")).alias("n_b"))
        .count()
        .where(_met_enough(F.col("count"), F.col("n_a"), F.col("n_b")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sharing nine tenths of their three-word shingles, as components."""
    return jaccard_components(read_table(spark, folder, "documents"), Likeness(words=3, percent=90))
