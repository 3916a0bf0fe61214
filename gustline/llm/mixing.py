"""Mixing sources to target sizes by entropy balancing.

Every source gets a target number of words.  Among all ways to repeat or leave
out its documents that reach the target, entropy balancing takes the one
closest, in relative entropy, to using each document once.  With at most two
uses of a document, the solution tilts the odds of every use exponentially with
the document's size:

    rate = 2 / (1 + exp(-tilt * size / mean size))

The one unknown, the source's tilt, solves a convex dual problem by Newton's
method.  Each iteration is one aggregation over the distinct (source, size)
pairs.  Rates become whole copies by comparing their fraction with a number
drawn from the document's id, and a few last passes adjust the tilt until the
copies, not only the rates, add up to the target.  A document's copies then
follow from its own columns and its source's tilt: the documents themselves
are never sorted, grouped or moved, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import numbered, read_table, stored

WEIGHTS = (5, 2, 1)
TOTAL = 1.5  # words taken, as a share of all words
MOST = 2  # uses of a document
WORD = r"[^\x20\x09-\x0D]+"
STEPS = 16
NEWTON_STEPS = 40


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Each source's words and target words, from rows (source, size).

    Sources in code-point order, null last, have the weights in turn and share
    ``total`` times all words by weight.  No target exceeds ``MOST`` times its
    source's words; what is over is shared among the others in the same way.
    Returns source, source_size, documents, target.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = F.pmod("number", F.lit(len(weights))) + 1
    sources = stored(
        numbered(totals, F.asc_nulls_last("source")).select(
            "source", "source_size", "documents", F.element_at(F.array(*map(F.lit, map(float, weights))), order.cast("int")).alias("weight")
        ),
        "sources",
    )
    full, level = F.col("source_size") * MOST, 0.0
    while True:  # ends: the level only rises, and each pass fills one more source at least
        over = full <= F.lit(level) * F.col("weight")
        s = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(over, full)).alias("filled"),
            F.sum(F.when(~over, F.col("weight"))).alias("open"),
        ).first()
        if not s["open"]:
            break
        after = ((s["all"] or 0) * total - (s["filled"] or 0)) / s["open"]
        if after <= level * (1 + 1e-12):
            break
        level = after
    return sources.select("source", "source_size", "documents", F.least(full.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _rate(tilt: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * F.col("size") * F.col("documents") / F.col("source_size")))


def _copies(tilt: Column) -> Column:
    """Whole uses of a document at a tilt: its rate, rounded up or down by a number drawn from its id."""
    drawn = (F.shiftright(F.xxhash64("doc_id"), 11) + F.lit(2**52)) / F.lit(2.0**53)
    tilted = F.floor(_rate(tilt) + drawn)
    full = F.col("target") >= F.col("source_size") * MOST
    return F.when(F.col("size") == 0, F.lit(1)).when(full, F.lit(MOST)).otherwise(tilted).cast("long")


def _balance(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Sources with the tilt at which expected words meet the target: Newton steps, kept inside known bounds."""
    state = sources.withColumns({"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "error": F.lit(1.0)})
    names = state.columns
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("tilt"))
        slope = F.col("size") * F.col("size") * F.col("documents") / F.col("source_size") * rate * (1 - rate / MOST)
        sums = (
            cells.join(state, cells.cell_source.eqNullSafe(state.source))
            .groupBy(*names)
            .agg(F.sum(F.col("rows") * F.col("size") * rate).alias("words"), F.sum(F.col("rows") * slope).alias("slope"))
            .withColumn("short", F.col("target") - F.col("words"))
            .withColumn("low", F.when(F.col("short") > 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("short") <= 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.col("tilt") + F.col("short") / F.greatest("slope", F.lit(1e-9)))
            .withColumn(
                "next",
                F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")) & (F.abs(F.col("step") - F.col("tilt")) < 4 + 2 * F.abs("tilt")), F.col("step"))
                .when(F.col("high") == float("inf"), F.col("tilt") * 2 + 4)
                .when(F.col("low") == float("-inf"), F.col("tilt") * 2 - 4)
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .withColumn("error", F.abs("short") / F.greatest("target", F.lit(1.0)))
        )
        state = stored(sums.withColumn("tilt", F.when(F.col("error") < 1e-4, F.col("tilt")).otherwise(F.col("next"))).select(*names), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0) < 1e-4:
            break
    return state.select(*sources.columns, "tilt")


def _settle(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Sources with the tilt at which whole copies come nearest the target.

    Copies grow with the tilt, so every pass tries ``STEPS`` tilts at once and keeps the two between which the target lies.
    """
    spread = [0.0] + [4.0**k / 1000 for k in range(STEPS // 2)]
    tries = [F.col("tilt") + d * (1 + F.abs("tilt")) for d in sorted({-x for x in spread} | set(spread))]
    state = sources
    for _ in range(4):
        named = {f"t{i}": t for i, t in enumerate(tries)}
        tried = state.withColumns(named)
        rows = sized.withColumnRenamed("source", "row_source")
        sums = (
            rows.join(tried, F.col("row_source").eqNullSafe(F.col("source")))
            .groupBy(*tried.columns)
            .agg(*[F.sum(F.col("size") * _copies(F.col(t))).alias(f"w_{t}") for t in named])
        )
        points = F.array_sort(F.array(*[F.struct(F.col(t).alias("tilt"), F.col(f"w_{t}").alias("words")) for t in named]))
        below = F.filter("points", lambda p: p.words <= F.col("target"))
        above = F.filter("points", lambda p: p.words > F.col("target"))
        near = F.array_min(F.transform("points", lambda p: F.struct(F.abs(p.words - F.col("target")).alias("off"), p.tilt.alias("tilt"))))
        state = stored(
            sums.withColumn("points", points)
            .withColumn("tilt", near.tilt)
            .withColumn("low", F.coalesce(F.array_max(F.transform(below, lambda p: p.tilt)), F.col("tilt")))
            .withColumn("high", F.coalesce(F.array_min(F.transform(above, lambda p: p.tilt)), F.col("tilt")))
            .select(*sources.columns, "low", "high"),
            "tilts",
        )
        tries = [F.col("tilt")] + [F.col("low") + (F.col("high") - F.col("low")) * i / STEPS for i in range(STEPS + 1)]
    return state.select(*sources.columns)


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Documents (doc_id, source, size in words, any others) with how often the mix uses each.

    Adds source_size, target (both of the document's source, in words) and
    copies (0 to 2).  Copies are a function of id, size and source, so repeated
    rows are used alike.  A null source is a source of its own, a null id an id
    like others; documents without words take part once.  Columns of the
    added names that ``documents`` already has are replaced.
    """
    sized = stored(documents.select("doc_id", "source", "size"), "sizes")
    sources = source_targets(sized, weights, total)
    worded = sized.where("size > 0")
    cells = stored(worded.groupBy(F.col("source").alias("cell_source"), "size").agg(F.count("*").alias("rows")), "cells")
    open_ = stored(sources.where((F.col("source_size") > 0) & (F.col("target") < F.col("source_size") * MOST)), "sources")
    tilts = _settle(worded, _balance(cells, open_)).select(F.col("source").alias("tilted"), "tilt")
    solved = stored(
        sources.join(tilts, F.col("source").eqNullSafe(F.col("tilted")), "left").select(
            F.col("source").alias("mix_source"), "source_size", F.col("documents"), "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt")
        ),
        "tilts",
    )
    kept = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    rows = documents.select("doc_id", "source", "size", F.struct(*kept).alias("row"))
    used = rows.join(solved, F.col("source").eqNullSafe(F.col("mix_source")))
    return used.select("row.*", "source_size", "target", _copies(F.col("tilt")).alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    sized = stored(read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size")), "sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
