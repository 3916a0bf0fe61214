"""License texts in documents, found by diagonal voting.

Every pair of consecutive words of a document is joined with the word pairs of
known license texts.  A match at word p of the document and word q of a license
text votes for the diagonal p - q, the place where that text would begin.  A
verbatim text gathers all its votes on one diagonal; one with words
added or left out spreads them over neighbouring diagonals.  So the votes of a narrow
band of diagonals are taken together, and a band counts when it holds enough of the
text's pairs.  As a band lets no pair stray far from its place, the same words in
another order do not add up.

Long texts are cut into parts that vote on their own: a document that quotes
only the end of a license is found as well.

Each task reads its own documents, joins them with the thousand or so pairs of
the license texts and passes on only documents' keys and matches, so a
document's words never leave their task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.storage import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class License:
    """A known text (lower-case words), its label, and the share of a part's word pairs that a span must hold."""

    label: str
    words: str
    share: float = 0.6


# Short phrases that name a license; each must occur word for word.
PHRASES = (
    License("mit", "mit license", 1.0),
    License("apache", "apache license", 1.0),
    License("gpl", "general public license", 1.0),
)

# Opening sentences of public licenses and common one-line notices.
NOTICES = (
    License("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    License("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    License("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    License("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    License("mpl", "this source code form is subject to the terms of the mozilla public license"),
    License("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    License("cc", "this work is licensed under a creative commons attribution", 0.75),
    License("cc", "licensed under cc by", 1.0),
)

# What follows these openings in the full texts: grants, conditions and disclaimers.
TERMS = (
    License(
        "mit",
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish"
        " distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to"
        " the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the software the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders"
        " be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in"
        " connection with the software or the use or other dealings in the software",
    ),
    License(
        "apache",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
        " without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions"
        " and limitations under the license",
    ),
    License(
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of"
        " merchantability or fitness for a particular purpose see the gnu general public license for more details you should have received a copy"
        " of the gnu general public license along with this program",
    ),
    License(
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
        " redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
        " documentation and or other materials provided with the distribution",
    ),
    License(
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not"
        " limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the"
        " copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but"
        " not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on"
        " any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the"
        " use of this software even if advised of the possibility of such damage",
    ),
    License(
        "isc",
        "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of"
        " merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential damages or any"
        " damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action"
        " arising out of or in connection with the use or performance of this software",
    ),
)

PART = 64  # words of a part at most: its pairs are kept as the bits of one number
BAND = 12  # diagonals that the votes of a part of this length may spread over


def _parts(words: list[str]) -> list[list[str]]:
    """A text cut into the fewest parts of like length."""
    n = -(-len(words) // PART)
    cuts = [len(words) * i // n for i in range(n + 1)]
    return [words[a:b] for a, b in zip(cuts, cuts[1:])]


def _license_pairs(spark: SparkSession, licenses: tuple[License, ...]) -> DataFrame:
    """The word pairs of all parts of the license texts, with their place in the part.

    ``step`` is what one diagonal counts of ``BAND``: votes may spread over a fifth of a part's
    length, and not at all where every pair must be held.
    """
    rows = []
    for i, license_ in enumerate(licenses):
        words = license_.words.split()
        if len(words) < 2:
            raise ValueError(f"a license text has two words at least: {license_.words!r}")
        for part, held in enumerate(_parts(words)):
            step = BAND + 1 if license_.share == 1 else BAND // max(1, len(held) // 5)
            rows += [(i, part, license_.label, step, len(held) - 1, license_.share, q, a, b) for q, (a, b) in enumerate(zip(held, held[1:]))]
    schema = "license int, part int, label string, step int, pairs int, share double, place int, a string, b string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("a", "b"))


def license_spans(documents: DataFrame, licenses: tuple[License, ...] = PHRASES + NOTICES + TERMS) -> DataFrame:
    """Licenses found in documents (doc_id, text), one row per distinct document.

    Returns doc_id, text_hash, copies (rows with this id and text), n_words and
    ``spans``: an array of (license, label, first_word, coverage), in which
    ``license`` is the place in ``licenses`` and words count from 0; each part of a
    long text is a span of its own, and ``first_word`` is the first word held.  A null
    text is an empty one; documents without words or licenses have no spans.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.array_remove(F.split(lower, SEPARATORS), "").alias("words")
    )
    # An empty word in front gives every document a pair that matches nothing and stands for the document itself.
    pairs = words.select(
        "doc_id",
        "text_hash",
        F.size("words").alias("n_words"),
        F.posexplode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("x"), F.col("words").alias("y"))).alias("at", "zip"),
    ).select("doc_id", "text_hash", "n_words", "at", F.col("zip.x").alias("x"), F.col("zip.y").alias("y"))
    known = F.broadcast(_license_pairs(documents.sparkSession, licenses))  # a thousand rows or so, given in the code
    document, text = ["doc_id", "text_hash", "n_words"], ["license", "part", "label", "step", "pairs", "share"]
    votes = (
        pairs.join(known, (F.xxhash64("x", "y") == known.pair) & (F.col("x") == known.a) & (F.col("y") == known.b), "left")
        .where("license is not null or at = 0")
        .groupBy(*document, *text, ((F.col("at") - 1 - F.col("place")) * F.col("step")).cast("long").alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("seen"), F.min(F.col("at") - 1).alias("first_word"), F.count("*").alias("copies"))
    )
    along = Window.partitionBy("doc_id", "text_hash", "license", "part").orderBy("diagonal")
    band = along.rangeBetween(0, BAND)
    enough = votes.select(
        *document, *text, "diagonal", "copies",
        F.min("first_word").over(band).alias("first_word"),
        (F.bit_count(F.bit_or("seen").over(band)) / F.col("pairs")).alias("coverage"),
    ).where("license is null or coverage >= share")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > BAND
    spans = (
        enough.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, *text, "span")
        .agg(F.min("first_word").alias("first_word"), F.max("coverage").alias("coverage"), F.max("copies").alias("copies"))
    )
    found = F.when(F.col("license").isNotNull(), F.struct("license", "label", "first_word", "coverage"))
    return spans.groupBy("doc_id", "text_hash", "n_words").agg(
        F.max(F.when(F.col("license").isNull(), F.col("copies"))).alias("copies"), F.collect_list(found).alias("spans")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, where license phrases stand, and the labels of all licenses found."""
    found = license_spans(read_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s.license < len(PHRASES))
    starts = F.transform(phrases, lambda s: s.first_word.cast("long"))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.coverage)), F.lit(0.0)).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
