"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenised.

Every stage takes the documents that the one before it left, and all but the
last return documents with the same columns.  Stages are joined by Parquet
tables in the shared work folder, so a stage that fails is run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.decontamination import without_leaks
from gustline.llm.languages import UNDETERMINED, held_out, learn_languages, with_language
from gustline.llm.mixing import mix, word_count
from gustline.llm.set_join import Likeness, jaccard_components
from gustline.llm.storage import read_table, stored
from gustline.llm.token_files import tokenise


def identified_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, with ``lang`` filled in where it was missing; those without text or letters go.

    Without any labels to learn from, all stay as they are.  Repeated rows are treated alike.
    """
    model = learn_languages(documents.where(~held_out()))
    if not model.languages:
        return documents
    rows = documents.select(F.struct("*").alias("row"), "text")
    known = with_language(rows, model).where(F.col("lang_pred") != UNDETERMINED)
    language = F.coalesce("row.lang", "lang_pred").alias("lang")
    return known.select(*[language if c == "lang" else F.col("row")[c].alias(c) for c in documents.columns])


def one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Rows without an id, or with one that others have too, are told apart by id and text together: each text
    is judged on its own, by a hash that takes the place of its id, and rows with the same id and text are kept once.
    Documents without words have no copies and stay.
    """
    unclear = documents.groupBy(F.col("doc_id").alias("id")).count().where("id is null or count > 1").select("id", F.lit(True).alias("unclear"))
    unclear = stored(unclear, "unclear-ids")
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    if unclear.isEmpty():
        rows = rows.withColumns({"unclear": F.lit(False), "key": F.col("doc_id")})
    else:
        own = F.when(F.col("unclear"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
        rows = rows.join(unclear, F.col("doc_id").eqNullSafe(F.col("id")), "left").withColumns({"unclear": F.coalesce("unclear", F.lit(False)), "key": own})
    groups = stored(jaccard_components(rows.select(F.col("key").alias("doc_id"), "text"), Likeness(words=5, percent=80)), "groups")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = rows.join(copies, F.col("key") == F.col("copy"), "left_anti")
    if unclear.isEmpty():
        return kept.select("row.*")
    return kept.where("not unclear").unionAll(kept.where("unclear").dropDuplicates(["doc_id", "text"])).select("row.*")


def decontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item; null and empty texts quote none and stay, repeated rows go or stay together."""
    return without_leaks(documents, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its share of the corpus.

    A null source is a source of its own.  Documents without words stay, once each, and repeated rows are used alike.
    """
    rows = documents.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mix(rows).select("row", F.explode(copies)).select("row.*")


def tokenised(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and where each document lies in them; a null or empty text is its end mark alone."""
    return tokenise(documents)


STAGES = [
    ("language identification", identified_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns what the last one reports."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
