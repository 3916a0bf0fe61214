"""SimHash fingerprints of documents, and all fingerprints near one another.

Every term of a document (a run of ``WORDS`` words) votes, with a weight that
grows with the logarithm of its count, for or against each bit of the
fingerprint, as the bits of its own hash say.  Similar documents share most
terms and so most bits.

Copies that share four fifths of their five-word shingles differ in 10 of the 128
bits at the median and in 18 at the 99th percentile; unrelated texts differ in about 64.

Fingerprints within a Hamming radius are found with block tables.  The bits are
cut into ``radius + 1`` blocks, so two fingerprints within the radius agree on a
whole block at least.  There is a table for each block, keyed by its bits, and
only fingerprints that share a key are compared.  A pair counts in the first
table where it meets, and each key passes on no more links than it has fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gustline.llm.hashing import in_slices, mix, shingles, text_words
from gustline.llm.storage import components, stored

BITS = 128
WORDS = 2
RADIUS = 18
CELLS = 1 << 18  # pairs compared at once
_SECOND = np.uint64(0xA0761D6478BD642F)
_SHIFTS = np.arange(8, dtype=np.uint64)
_LOWEST = np.uint64(0x0101010101010101)  # the lowest bit of each byte


def simhash(words: np.ndarray, k: int = WORDS, step: int = 51_000) -> bytes:
    """Fingerprint of a sequence of word hashes; all zero bits for an empty one.

    A term's weight is the number of binary digits of its count.  Votes are
    counted eight bits at a time: each byte of a 64-bit number holds one bit's
    count, for up to 255 terms.
    """
    terms, counts = np.unique(shingles(words, k), return_counts=True)
    terms = np.repeat(terms, np.frexp(counts)[1])
    votes = np.zeros((2, 8, 8), dtype=np.int64)
    for lo in range(0, len(terms), step):
        part = terms[lo : lo + step]
        bits = (np.stack([part, mix(part ^ _SECOND)], axis=1)[:, :, None] >> _SHIFTS) & _LOWEST
        sums = np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0)
        votes += sums.view(np.uint8).reshape(-1, 2, 8, 8).sum(axis=0, dtype=np.int64)
    return np.packbits(votes.ravel() * 2 > len(terms)).tobytes()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text, in hexadecimal; a null text is an empty one."""
    values, out = texts.tolist(), []
    for lo, hi in in_slices(values):
        words, bounds = text_words(values[lo:hi])
        out += [simhash(words[a:b]).hex() for a, b in zip(bounds, bounds[1:])]
    return pd.Series(out, dtype=object)


def _halves(fingerprint: Column) -> list[Column]:
    """The fingerprint's bits as 64-bit integers."""
    return [F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("long") for at in range(1, BITS // 4, 16)]


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b)))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _blocks(radius: int) -> list[tuple[int, int, int]]:
    """Blocks of bits, one more than the radius and two at least: the half each lies in, and the shifts left and right that leave it alone."""
    n, out = max(2, radius + 1), []
    for half, parts in enumerate((n // 2, n - n // 2)):
        cuts = [round(64 * i / parts) for i in range(parts + 1)]
        out += [(half, 64 - b, 64 - b + a) for a, b in zip(cuts, cuts[1:])]
    return out


def _compare(halves: np.ndarray, block: int, blocks: list[tuple[int, int, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares all fingerprints that agree on a block, given as two rows of 64-bit halves.

    Returns how many lie near each, without pairs that agree on an earlier block,
    and pairs (two rows of places) that link all that are linked by near ones.
    """
    n = halves.shape[1]
    other = halves[1 - blocks[block][0]]  # the half that the block says nothing about
    near, root, links = np.zeros(n, dtype=np.int64), np.arange(n), [np.zeros((2, 0), dtype=np.int64)]
    step = max(1, CELLS // n)
    for lo in range(0, n, step):
        cells = np.bitwise_count(other[lo : lo + step, None] ^ other[lo:]) <= radius
        pairs = np.stack(np.divmod(np.flatnonzero(cells), n - lo)) + lo
        pairs = pairs[:, pairs[0] < pairs[1]]
        differ = halves[:, pairs[0]] ^ halves[:, pairs[1]]
        keep = np.bitwise_count(differ).sum(axis=0) <= radius
        for half, left, right in blocks[:block]:
            keep &= (differ[half] << np.uint64(left)) >> np.uint64(right) != 0
        pairs = pairs[:, keep]
        near += np.bincount(pairs.ravel(), minlength=n)
        while (pairs := pairs[:, root[pairs[0]] != root[pairs[1]]]).size:
            low, high = np.sort(root[pairs], axis=0)
            high, at = np.unique(high, return_index=True)
            links.append(pairs[:, at])
            to = np.arange(n)
            to[high] = low[at]
            while (to != to[to]).any():
                to = to[to]
            root = to[root]
    return near, np.concatenate(links, axis=1)


def _near(distinct: DataFrame, radius: int) -> DataFrame:
    """For fingerprints with others near: rows (a, near), to be added up, and links (a, b)."""
    blocks = _blocks(radius)
    left, right = _halves(F.col("fingerprint"))
    halves = distinct.select(left.alias("left"), right.alias("right"))
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft(("left", "right")[half], up), down).alias("bits"))
        for i, (half, up, down) in enumerate(blocks)
    ]
    table = halves.select("left", "right", F.explode(F.array(*keys)).alias("key")).select("key.*", "left", "right")
    schema = pa.schema([("a", pa.string()), ("b", pa.string()), ("near", pa.int64())])

    def compared(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        prints = np.stack([rows.column(c).to_numpy().view(np.uint64) for c in ("left", "right")])
        near, links = _compare(prints, key[0].as_py(), blocks, radius)
        at = np.flatnonzero(near)
        a, b = ([p.tobytes().hex() for p in prints[:, i].T.astype(">u8")] for i in (np.concatenate([at, links[0]]), links[1]))
        columns = a, [None] * len(at) + b, near[at].tolist() + [0] * len(b)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return table.groupBy("block", "bits").applyInArrow(compared, "a string, b string, near bigint")


def near_classes(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Classes of documents (doc_id, fingerprint) linked by fingerprints within ``radius`` bits.

    Returns, for each distinct fingerprint, class_id (the smallest doc_id that
    links lead to) and near (how many other fingerprints lie within the
    radius).  Equal fingerprints are compared as one.  Null fingerprints are left out.
    """
    distinct = stored(fingerprints.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    found = stored(_near(distinct, radius), "near")
    counts = found.where("b is null").groupBy(F.col("a").alias("fingerprint")).agg(F.sum("near").alias("near"))
    links = found.where("b is not null").select("a", "b")
    roots = components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (
        rooted.join(classes, "root").join(counts, "fingerprint", "left").select("fingerprint", "class_id", F.coalesce("near", F.lit(0)).alias("near"))
    )
