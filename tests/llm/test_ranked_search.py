"""Ranked search against a brute-force version; all texts are made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from gustline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def brute_force(documents, items, top=20):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    many = sum(bool(bag) for _, bag in bags)
    length = sum(bag.total() for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, bag in bags:
            score = 0
            for t in terms(text):
                if bag[t]:
                    m = 75 + 25 * bag.total() * many // length
                    score += math.floor(1000 * math.log((2 * many + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found, key=lambda f: f[:3])[:top], 1)]
    return sorted(out, key=str)


def found(spark, documents, items, **options):
    d, i = spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    return sorted(map(tuple, ranked_search.search(d, i, **options).collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(60)] + ["É", "Naïve", "x1"]
    many = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)]
    copies = [many[0]] * 30 + [many[1] + " unrelated words"] * 5 + [many[1] + " other things"] * 5
    odd = [None, "", " ... ", "W1-w1_w1/W2", "w3 " * 5000]
    return [(500 - i, t) for i, t in enumerate(many + copies + odd)] + [(None, many[0]), (7, many[3]), (7, many[3]), (7, many[4])]


ITEMS = [(1, "w1 w2 w3"), (2, "w4 w4 É, w5"), (3, "nowhere"), (4, None), (5, ""), (None, "x1 NAÏVE naïve"), (1, "w1 w2 w3"), (1, "w9"), (6, " ".join(f"w{i}" for i in range(60)))]


def test_search_matches_brute_force(spark, texts):
    want = brute_force(texts, ITEMS)
    assert found(spark, texts, ITEMS) == want
    assert found(spark, texts, ITEMS, block_words=20) == want  # several blocks of items


def test_fewer_places_and_empty_tables(spark, texts):
    assert found(spark, texts, ITEMS, top=3) == brute_force(texts, ITEMS, top=3)
    assert found(spark, [], ITEMS) == found(spark, texts, []) == found(spark, [(1, None)], ITEMS) == []


def test_benchmark_search_over_tables_with_more_columns(spark, texts, tmp_path):
    spark.createDataFrame([(*t, 1, "x", 2) for t in texts], "doc_id bigint, text string, item_id int, rank string, score int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, 3, "y") for i in ITEMS], "item_id bigint, text string, doc_id int, m string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = ranked_search.benchmark_search(spark, str(tmp_path))
    assert result.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, result.collect()), key=str) == brute_force(texts, ITEMS)
