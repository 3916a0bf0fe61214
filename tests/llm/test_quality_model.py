"""The quality model: its pair sums by brute force, accuracy on documents held out, and odd rows; texts are made up for the test."""

from itertools import combinations

import numpy as np

from gustline.llm import quality_model
from gustline.llm.languages import held_out

TEXTS = ["Plain prose, in two lines.\nSecond line.", "BUY!!! NOW!!! $$$ ###", "", None, "word " * 30_000, "é" * 50, "\n\n"]


def test_pair_sums_match_brute_force():
    rng = np.random.default_rng(2)
    x = quality_model.features(TEXTS[:4] + ["a b c a"], [np.array([1.0, np.nan, 0, 5, 1e12])])
    size = int(x.index.max()) + 1
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    for i, odds in enumerate(model.sums(x)[0]):
        some = [(model.vectors[k] * v, model.weights[k] * v) for k, v in zip(x.index[x.starts[i] : x.starts[i + 1]], x.value[x.starts[i] : x.starts[i + 1]])]
        want = 0.3 + sum(w for _, w in some) + sum(a[0] @ b[0] for a, b in combinations(some, 2))
        assert np.isclose(odds, want)


def test_features_do_not_depend_on_neighbours():
    together = quality_model.features(TEXTS)
    for i, text in enumerate(TEXTS):
        alone = quality_model.features([text])
        part = slice(together.starts[i], together.starts[i + 1])
        assert alone.index.tolist() == together.index[part].tolist() and np.allclose(alone.value, together.value[part])


def test_quality_of_documents_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    told = quality_model.document_quality(spark, folder)
    assert told.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = told.join(labels, "doc_id").where("held_out").toPandas()
    good, bad = rows[rows["quality"] == 1]["score"].to_numpy(), rows[rows["quality"] == 0]["score"].to_numpy()
    above = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2  # the area under the ROC curve
    print("accuracy", (rows["predicted"] == rows["quality"]).mean(), "area", above)
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95 and above > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, t, None if i % 2 else i, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "x"), (0, TEXTS[0], 0, "x"), (0, TEXTS[0], 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, score string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, None), (2, None), (None, 1), (77, 1)], "doc_id bigint, label int")
    model = quality_model.learn_quality(documents, labels, ["n_chars"])
    told = quality_model.with_quality(documents, model, ["n_chars"])
    assert told.columns == ["doc_id", "text", "n_chars", "score"]
    scores = [r["score"] for r in told.collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores) and scores[-1] == scores[-2] == scores[0]
    blank = quality_model.learn_quality(documents, labels.limit(0))
    assert blank.bias == 0 and not blank.weights.any()
    assert quality_model.with_quality(documents.limit(0), model, ["n_chars"]).count() == 0


def test_held_out_labels_do_not_change_scores(spark, tmp_path):
    documents = spark.createDataFrame([(i, f"text {i} " + "!!" * (i % 2) * 20, 1) for i in range(60)], "doc_id bigint, text string, n_chars bigint")
    for name, wrong in (("a", 0), ("b", 1)):
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.range(60).select("id", held_out("id").alias("held")).selectExpr("id as doc_id", f"int(if(held, {wrong}, id % 2)) as quality").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    a, b = (sorted(map(tuple, quality_model.document_quality(spark, f"{tmp_path}/{n}").collect())) for n in "ab")
    assert a == b
