"""The stages of the corpus pipeline on small tables with odd rows; all texts are made up for the test."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, target string"
EN = "the wind was cold and the people of the town went home before the night came over the hill "
DE = "der wind war kalt und die leute aus der stadt gingen nach hause bevor die nacht ueber den berg kam "
STORY = " ".join(f"word{i}" for i in range(100))
OTHER = " ".join(f"other{i}" for i in range(100))


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, "x")[:6] for r in rows], SCHEMA)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_language_stage_labels_documents_and_drops_texts_without_letters(spark):
    rows = [(i, (EN if i % 2 else DE) + str(i), "en" if i % 2 else "de", "a") for i in range(40)]
    odd = [(50, EN, None, "a"), (None, DE, None, None), (51, "12 ... 7", "en", "a"), (52, "", "en", "a"), (53, None, None, "a")]
    out = corpus_pipeline.identified_language(spark, frame(spark, rows + odd), "")
    assert out.columns == frame(spark, rows).columns
    found = {r["doc_id"]: r["lang"] for r in out.collect()}
    assert found == {i: "en" if i % 2 else "de" for i in range(40)} | {50: "en", None: "de"}
    unlabelled = frame(spark, [(*r[:2], None, None) for r in odd])
    assert kept(corpus_pipeline.identified_language(spark, unlabelled, "")) == kept(unlabelled)


def test_near_duplicate_stage_tells_documents_apart_by_id_and_text(spark):
    rows = [(1, STORY), (2, STORY), (2, OTHER), (None, STORY), (None, "alone in the world today"), (3, ""), (4, None), (4, None), (5, "few words"), (5, "few words")]
    out = corpus_pipeline.one_of_each_group(spark, frame(spark, [(*r, "en", "a") for r in rows]), "")
    texts = [r["text"] for r in out.collect()]
    assert sorted(map(str, texts)) == sorted(map(str, [STORY, OTHER, "alone in the world today", "", None, "few words"]))
    assert corpus_pipeline.one_of_each_group(spark, frame(spark, []), "").count() == 0


def test_decontamination_stage_keeps_clean_documents(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(STORY.split()[20:60])), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, STORY), (1, OTHER), (None, STORY), (2, ""), (3, None), (3, None)]
    out = corpus_pipeline.decontaminated(spark, frame(spark, [(*r, "en", "a") for r in rows]), str(tmp_path))
    assert kept(out) == kept(frame(spark, [(*r, "en", "a") for r in [(1, OTHER), (2, ""), (3, None), (3, None)]]))


def test_mixing_stage_returns_documents_as_often_as_they_are_used(spark):
    rows = [(i, STORY, "en", "ab"[i % 2]) for i in range(400)] + [(900, None, None, None), (None, "", None, "a")]
    documents = frame(spark, rows)
    out = corpus_pipeline.mixed(spark, documents, "")
    assert out.schema.names == documents.schema.names
    uses = {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert uses[900] == uses[None] == 1 and max(uses.values()) == 2
    assert sum(uses.values()) - 2 == pytest.approx(600, rel=0.05)


def test_all_stages_on_small_tables(spark, small_folder):
    told = corpus_pipeline.run(spark, small_folder)
    assert told.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = told.orderBy("start").collect()
    assert rows[0]["start"] == 0 and all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
    assert os.environ["TOKENIZER_DIR"] and len(rows) > 50
