"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows.

All texts, credentials and URLs are made up for the tests.
"""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import credentials, decontamination, fingerprints, languages, licenses, mixing, page_text, set_join, storage, token_files, url_rules
from gustline.llm.hashing import text_slices, text_words

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, target string"
WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
ROWS = [
    (1, BASE, "en", "a", 1, "x"),
    (2, BASE, "en", "a", 1, "x"),
    (2, BASE, "en", "a", 1, "x"),
    (3, BASE.replace("w60 ", "changed "), "en", "b", None, None),
    (4, " ".join(WORDS[200:400] * 30), "de", None, 1, "x"),
    (5, "", None, "b", 0, None),
    (6, None, "en", "c", 0, None),
    (7, "two words", "en", "c", 9, None),
    (8, "two words", "en", "c", 9, None),
    (9, "...  \n 12", None, "c", 9, None),
    (None, BASE, "en", "c", 9, None),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_hashes_do_not_depend_on_neighbours():
    words, bounds = text_words(["One two", None, "  TWO\tone ", "é two"])
    assert bounds.tolist() == [0, 2, 2, 4, 6]
    assert words[0] == words[3] and words[1] == words[2] == words[5] and len(set(words.tolist())) == 3


def test_text_slices_keep_every_text_in_order():
    texts = ["ab", None, "", "x" * 25, "é" * 4, "c"]
    for size in (1, 10, 1000):
        slices = list(text_slices(pa.array(texts, pa.string()), size))
        assert sum(slices, []) == texts and all(slices)
    assert sum(text_slices(pa.array([], pa.string())), []) == []


def test_jaccard_components_match_brute_force(spark, documents, empty):
    def shingles(text, k=3):
        words = (text or "").lower().split()
        return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())

    rng = np.random.default_rng(7)
    texts = {i: r[1] for i, r in enumerate(ROWS)}
    for i in range(20, 140):  # edited copies of three texts
        words = WORDS[100 * (i % 3) : 100 * (i % 3) + 100]
        for at in rng.integers(0, 100, rng.integers(0, 5)):
            words[at : at + 1] = [] if rng.random() < 0.3 else [f"new{rng.integers(0, 40)}"]
        texts[i] = " ".join(words)
    root = {i: i for i in texts}
    sets = {i: shingles(t) for i, t in texts.items()}
    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = set_join.jaccard_components(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), set_join.Likeness(3, 90))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {i: (len(sets[i]), root[i]) for i in texts}
    odd = set_join.jaccard_components(documents, set_join.Likeness(5, 80)).collect()
    assert len(odd) == len(ROWS) and {(r[0], r[2]) for r in odd} >= {(None, None), (5, 5), (6, 6), (8, 7), (2, 1), (3, 1)}
    assert set_join.jaccard_components(empty, set_join.Likeness(5, 80)).count() == 0


def test_token_files_round_trip(spark, documents, empty, tokenizer_file, tmp_path):
    tokenizer = token_files._tokenizer(tokenizer_file)[0]
    rows = token_files.read_token_files(token_files.write_token_files(documents, tokenizer_file, str(tmp_path)), str(tmp_path)).orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(rows, sorted(ROWS, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer_file, str(tmp_path)), str(tmp_path)).count() == 0
    odd = ["  a  b ", "a\n b", "\n\n x", " lead", "it's 's", "a b", None]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
    for most in (0, 10**6):  # forgetting all words after each slice, and none
        known = token_files.WordIds(tokenizer_file, most)
        for _ in range(2):
            ids, sizes = token_files.encode_texts(pa.array(odd), known)
            assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_long_texts_are_encoded_in_parts(tokenizer_file):
    tokenizer = token_files._tokenizer(tokenizer_file)[0]
    texts = ["one", " ".join(WORDS), None, "a  b \n c" * 40, "x" * 300, "", "last one"]
    for size in (7, 100, 10**6):
        ids, ends, count = [], [], 0
        for part, end in token_files.encoded_slices(pa.array(texts), token_files.WordIds(tokenizer_file), size):
            ids += part.tolist()
            ends += (end + count).tolist()
            count += len(part)
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids == sum(want, []) and ends == np.cumsum([len(w) for w in want]).tolist()


def test_elias_fano_select_and_decode():
    for values in ([], [0], [5, 5, 5], [0, 1, 1000, 10**12], list(range(0, 9000, 7))):
        coded = token_files.EliasFano.encode(np.array(values, dtype=np.int64))
        assert coded.decode().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_mix_reaches_targets_with_at_most_two_uses(spark, documents, empty):
    rows = [(i, f"s{i % 4}", 50 + i * 37 % 400) for i in range(2000)] + [(None, None, 10), (1, "s1", 0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 2).all()
    taken = (mixed["size"] * mixed["copies"]).groupby(mixed["source"]).sum()
    assert np.allclose(taken, mixed.groupby("source")["target"].first(), rtol=0.01)
    sized = documents.withColumn("size", mixing.word_count())
    assert mixing.mix(sized).count() == len(ROWS)
    assert mixing.mix(empty.withColumn("size", mixing.word_count())).count() == 0


def test_languages_by_held_out_accuracy_and_odd_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = languages.learn_languages(table.where(~languages.held_out()))
    told = languages.with_language(table.where(languages.held_out()), model).toPandas()
    assert (told["lang_pred"] == told["lang"]).mean() > 0.97 and told["score"].between(0, 1).all()
    assert [model.best(t) for t in (None, "", "12 ...")] == [("und", 0.0)] * 3
    texts = table.where("lang = 'de'").first()["text"], table.where("lang = 'es'").first()["text"]
    assert set(model.shares(" ".join(t[:800] for t in texts))) == {"de", "es"}


def test_languages_of_many_copies_are_learned(spark):
    rows = [(i, f"only text of language {i % 12}", f"l{i % 12:02}") for i in range(4800)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample=40)
    assert model.languages == [f"l{i:02}" for i in range(12)]


def test_leaks_are_found_verbatim_and_edited(spark, documents, empty):
    item = WORDS[10:50]
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [(1, " ".join(["x"] * 30 + item)), (2, " ".join(edited)), (3, " ".join(WORDS[300:])), (4, None), (4, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (2, 7)]
    assert next((r["first_word"], r["end_word"], r["score"]) for r in found if r["doc_id"] == 1) == (30, 70, 1.0)
    assert decontamination.without_leaks(documents, benchmark).count() == 6
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_leaks_with_every_fifth_or_sixth_word_replaced_beside_a_verbatim_copy(spark):
    item = WORDS[10:50]
    texts = [" ".join(item)] + [" ".join("other" if i % n == n - 1 else w for i, w in enumerate(item)) for n in (5, 6)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark)
    assert {r["doc_id"]: r["score"] for r in found.collect()} == {0: 1.0, 1: pytest.approx((32 - 7 / 2) / 40), 2: pytest.approx((34 - 6 / 2) / 40)}  # a replaced last word lies outside the copy


def test_license_phrases_and_notices(spark, documents):
    notice = "Permission is hereby granted, free of charge, to any (legal) person obtaining a copy of this software and documentation files"
    rows = [(1, "MIT License. the mit-license"), (1, notice), (1, notice), (2, None)]
    spans = {(r["doc_id"], r["n_words"]): r for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sorted(s["first_word"] for s in spans[1, 5]["spans"]) == [0, 3]
    assert [s["label"] for s in spans[1, 20]["spans"]] == ["mit"] and spans[1, 20]["copies"] == 2
    assert spans[2, 0]["spans"] == [] and licenses.license_spans(documents).count() == 10


def test_license_parts_are_found_in_order_only(spark):
    terms = {t.label: t.words.split() for t in licenses.TERMS[:4]}
    bsd = next(n.words.split() for n in licenses.NOTICES if n.label == "bsd")
    backwards = [w for i in range(len(bsd) - 2, -1, -2) for w in bsd[i : i + 2]]
    rng = random.Random(3)
    changed = ["other" if rng.random() < 0.08 else w for w in terms["mit"]]
    texts = {
        "all": (["so"] * 5 + terms["mit"], {"mit"}, 5),
        "end": (terms["mit"][-50:], {"mit"}, 2),  # where the last part of the text begins
        "changed": (changed, {"mit"}, None),
        "two": (terms["gpl"] + ["x"] * 70_000 + terms["apache"], {"gpl", "apache"}, 0),
        "backwards": (backwards, set(), None),
        "shuffled": (rng.sample(terms["mit"], len(terms["mit"])), set(), None),
    }
    rows = [(i, " ".join(words)) for i, (words, _, _) in enumerate(texts.values())]
    found = {r["doc_id"]: r["spans"] for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, (name, (_, labels, first)) in enumerate(texts.items()):
        assert {s["label"] for s in found[i]} == labels, name
        assert all(s["first_word"] >= 0 for s in found[i]), name
        assert first is None or min(s["first_word"] for s in found[i]) == first, name


def test_license_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["MIT", "license", "apache", "general", "public", "x"], k=rng.randrange(60)))) for i in range(60)]
    found = licenses.license_spans(spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.PHRASES).collect()
    for r in found:
        words = rows[r["doc_id"]][1].lower().split()
        want = [(p.label, at) for p in licenses.PHRASES for at in range(len(words)) if words[at : at + len(p.words.split())] == p.words.split()]
        assert sorted((s["label"], s["first_word"]) for s in r["spans"]) == sorted(want)


def test_credentials_match_python_regular_expressions(spark):
    texts = ["password = 'abcdefgh1'; é token:short", "x" + "0123456789abcdef" * 3, "AKIA" + "Z9" * 8 + " AKIA12", None, "", "api_key=" + "a1" * 20]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    for doc_id, spans in found.collect():
        want = [
            (m.start(), k, r.kind, m.end())
            for k, r in enumerate(credentials.BASE_RULES + credentials.MORE_RULES)
            for m in re.finditer(r.pattern, texts[doc_id] or "")
            if len(m[r.group]) >= r.least
        ]
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in spans] == sorted(want)


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1?q", "https://NET/x", "http://net", "http://www.casino-win.example.org/x", "no scheme", None, "x://b.org/fr/#"]
    judged = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"))
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()} == {
        0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"), 6: ("org/fr/", "allow"),
    }


def test_page_layout():
    html = "<title>no</title><p>One<p>T &amp; b<ul><li>a<li>b<ol><li>x</ol></ul><table><tr><th>Name<th>N<tr><td>fig<td>10</table><i hidden>no</i><b>bo</b>ld<br>end"
    assert page_text.render(html) == "One\n\nT & b\n\n- a\n- b\n  1. x\n\nName  N\nfig   10\n\nbold\nend"
    assert page_text.render(None) == page_text.render("<script>if (a</b>) x</script>") == ""


def test_only_attributes_that_hide_an_element_hide_it():
    shown = ['title="The hidden gem"', 'class="nav hidden lg:block"', "data-style='display:none'", 'style="backface-visibility: hidden"', "title=hidden", 'alt="a style=display:none b"']
    assert [page_text.render(f"<div {a}>text</div>") for a in shown] == ["text"] * len(shown)
    hidden = ["hidden", "HIDDEN=''", 'class="a"hidden', 'style="color: red; display: none"', "style=visibility:hidden", 'id=x style = "DISPLAY:none !important"']
    assert [page_text.render(f"<div {a}>text</div>") for a in hidden] == [""] * len(hidden)


def test_loosely_written_pages_keep_their_text():
    assert page_text.render("<p>a <td>cell</td> b<tr><th>c") == "a cell bc"
    assert page_text.render("<head><title>no</title><meta charset=x><p>Shown<p>too") == "Shown\n\ntoo"
    assert page_text.render("<html><head> <style>no</style> Shown <b>too</b>") == "Shown too"
    assert page_text.render("<textarea>\na &lt;b>\n  c</textarea>") == "a <b>\n  c"
    assert page_text.render("<p>Size <select><option>S<option selected>M</select>") == "Size\nS\nM"
    assert page_text.render("<p>x<svg><title/><defs/><desc>no</desc><path d='M0'/><text>Label</text><text>two</text></svg><p>y") == "x\nLabel\ntwo\n\ny"


def test_sets_too_unlike_in_size_to_link_are_not_listed_and_tables_on_the_way_go(spark, monkeypatch):
    kept = {}

    def stored(df, name, folder=None):
        table = storage.stored(df, name, folder)
        kept[name] = (table.count(), folder)
        return table

    monkeypatch.setattr(set_join, "stored", stored)
    parts = [" ".join(WORDS[i : i + 4]) for i in range(0, 118, 2)]  # each shares two shingles with the whole
    texts = list(enumerate([BASE, *parts]))
    found = set_join.jaccard_components(spark.createDataFrame(texts, "doc_id bigint, text string"), set_join.Likeness(3, 90))
    assert all(r["component_id"] == r["doc_id"] for r in found.collect())
    count, folder = kept["lists"]
    assert count == 0 and spark.read.parquet(folder).isEmpty()


def test_sets_that_met_by_chance_are_not_compared(spark, monkeypatch):
    compared, compare = [], set_join._compare

    def watched(pairs, texts, like):
        compared.append(pairs.count())
        return compare(pairs, texts, like)

    monkeypatch.setattr(set_join, "_compare", watched)
    parts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(10)]  # each text shares half of its shingles with the next
    texts = [(i, f"{parts[i]} {parts[(i + 1) % 10]}") for i in range(10)]
    found = set_join.jaccard_components(spark.createDataFrame(texts, "doc_id bigint, text string"), set_join.Likeness(3, 90))
    assert all(r["component_id"] == r["doc_id"] for r in found.collect())
    assert sum(compared) == 0


def test_bits_never_tell_sets_further_apart_than_they_are(spark):
    rng = np.random.default_rng(11)
    shingles = rng.integers(0, 2**64, 400, dtype=np.uint64)
    sets = [np.unique(s) for n in (0, 1, 60, 64, 65, 120, 130, 300) for s in (shingles[:n], np.append(shingles[: n * 9 // 10], rng.integers(0, 2**64, 3, dtype=np.uint64)))]
    pairs = [(len(np.setxor1d(x, y)), set_join._bits(x).tolist(), set_join._bits(y).tolist()) for x in sets for y in sets]
    rows = spark.createDataFrame(pairs, "apart bigint, x array<bigint>, y array<bigint>")
    found = rows.select("apart", set_join._least_difference(rows.x, rows.y)).collect()
    assert all(least <= apart and (apart - least) % 2 == 0 for apart, least in found if least) and max(least for _, least in found) > 50


def test_near_fingerprints_match_brute_force(spark, documents):
    rng = np.random.default_rng(3)
    prints = [rng.bytes(16)] + [bytes(16)]
    for _ in range(60):
        bits = np.unpackbits(np.frombuffer(prints[rng.integers(0, len(prints))], np.uint8))
        bits[rng.integers(0, 128, 3)] ^= 1
        prints.append(np.packbits(bits).tobytes())
    distinct = sorted(set(prints))
    rows = spark.createDataFrame([(i, p.hex()) for i, p in enumerate(prints)], "doc_id bigint, fingerprint string")
    for radius in (3, fingerprints.RADIUS):
        near = {a.hex(): sum(a != b and (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() <= radius for b in distinct) for a in distinct}
        assert {r["fingerprint"]: r["near"] for r in fingerprints.near_classes(rows, radius).collect()} == near
    told = documents.select("doc_id", fingerprints.fingerprint("text").alias("f")).collect()
    assert told[0]["f"] == told[1]["f"] != told[4]["f"] and told[5]["f"] == told[6]["f"]


def test_edited_copies_are_in_the_class_of_their_original(spark):
    rng = np.random.default_rng(5)
    originals = [[f"w{w}" for w in rng.integers(0, 400, 200)] for _ in range(6)]
    copies = [["new" if i % 70 == 35 else w for i, w in enumerate(words)] for words in originals]
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(originals + copies)], "doc_id bigint, text string")
    prints = texts.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))
    classes = prints.join(fingerprints.near_classes(prints), "fingerprint").collect()
    assert {r["doc_id"]: (r["class_id"], r["near"]) for r in classes} == {i: (i % 6, 1) for i in range(12)}
