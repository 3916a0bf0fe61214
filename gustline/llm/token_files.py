"""Token-id files with compressed document boundaries.

Documents are tokenised in ascending id order and laid end to end as one long
array of token ids, cut into shards.  A shard is one binary file:

    ids      the token ids, each in the fewest whole bytes that hold the vocabulary
    index    two monotone sequences in Elias-Fano form: where each document
             ends in the id array, and the document ids above the smallest
    footer   little-endian 64-bit integers: magic number, documents, documents
             without an id (they come first), smallest document id, bytes per
             id, length of the index in bytes

Elias-Fano splits each value into low bits, stored as they are, and high bits,
stored as gaps in unary, which takes about two bits a value more than the low
bits: a few bytes per document instead of a 64-bit offset.  ``select`` finds
one boundary from the unary part's set bits without decoding the rest.

Shards are written through Arrow's file systems, so the output folder may be
local shared storage, HDFS or an object store.  Every attempt writes its own
file, and the manifest names the attempt whose task succeeded, so a lost
executor or a speculative copy never leaves a half-written shard in use.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.hashing import text_slices
from gustline.llm.storage import read_table, stored
from gustline.sources.tables import work_folder

MAGIC = 0x31304B4F54
FOOTER = struct.Struct("<6q")
MANIFEST = "shard int, path string, documents bigint, tokens bigint"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
RESULT = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        # Set bits before each byte of the unary part: the directory that select() searches.
        self.ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(width, dtype=np.uint64)
        bits = np.empty((n, width), dtype=np.uint8)
        for i, shift in enumerate(shifts):
            bits[:, i] = (values >> shift) & np.uint64(1)
        low = np.packbits(bits.ravel(), bitorder="little")
        marks = np.zeros((top >> width) + n + 1, dtype=np.uint8)
        marks[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, width, low, np.packbits(marks, bitorder="little"))

    def select(self, i: int) -> int:
        """The i-th value, from the byte that holds the i-th set bit."""
        byte = int(np.searchsorted(self.ones, i, side="right"))
        before = int(self.ones[byte - 1]) if byte else 0
        bit = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[i - before]
        high = byte * 8 + int(bit) - i
        at = i * self.low_bits
        part = np.unpackbits(self.low[at // 8 : (at + self.low_bits + 7) // 8], bitorder="little")
        bits = part[at % 8 : at % 8 + self.low_bits]
        return (high << self.low_bits) | int(sum(int(b) << k for k, b in enumerate(bits)))

    def decode(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits]
        shifts = np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(self.count, self.low_bits).astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], dtype="<i8")
        return head.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The sequence at the start of ``data``, and what follows it."""
        count, width, n_low, n_high = np.frombuffer(data[:32], dtype="<i8").tolist()
        low = np.frombuffer(data[32 : 32 + n_low], dtype=np.uint8)
        high = np.frombuffer(data[32 + n_low : 32 + n_low + n_high], dtype=np.uint8)
        return cls(count, width, low, high), data[32 + n_low + n_high :]


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The tokenizer and, for each id, whether its text begins with a space."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    spaced = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    for token, i in tokenizer.get_vocab().items():
        spaced[i] = token.startswith("Ġ")  # how byte-level vocabularies write a space
    return tokenizer, spaced


class WordIds:
    """The ids of words met so far, each with a space before it, so that a word is encoded once for many texts.

    When the words held exceed ``most`` bytes, all are forgotten: memory is bounded however many words there are.
    """

    def __init__(self, tokenizer_file: str, most: int = 8_000_000):
        self.tokenizer_file, self.most = tokenizer_file, most
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Where ``sizes`` describes each of the given distinct words; new ones are encoded first."""
        if self.words.nbytes > self.most:
            self._forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        out = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            out[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
            ids, sizes = _spaced_words(new.to_pylist(), self.tokenizer_file)
            self.words = pa.concat_arrays([self.words, new])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return out


def encode_texts(texts: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and each text's number of ids; a null text has none.

    Byte-level tokenizers never join what follows a space and a visible
    character with what stands before them.  So each distinct word is encoded
    once, with its leading space, and its ids are put wherever it
    occurs.  Texts with white space after a space are encoded whole.
    """
    tokenizer, _ = _tokenizer(known.tokenizer_file)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, r" ([\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]|$)").to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    bounds = np.asarray(lists.offsets)
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    # The entries: every word after a space, then texts' first words, then texts encoded whole.
    heads, first = np.unique(index[bounds[:-1]], return_inverse=True)
    index = known.places(coded.dictionary)[index]
    index[bounds[:-1]] = len(known.sizes) + first
    index[bounds[:-1][whole]] = len(known.sizes) + len(heads) + np.arange(whole.sum())
    alone = coded.dictionary.take(pa.array(heads)).to_pylist() + texts.filter(pa.array(whole)).to_pylist()
    encoded = [np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
    ids = np.concatenate([known.ids, *encoded])
    sizes = np.concatenate([known.sizes, np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))])
    begins = np.cumsum(sizes) - sizes
    size = sizes[index]
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(begins[index] - ends[:-1], size) + np.arange(ends[-1])
    return ids[at], np.diff(ends[bounds])


def _spaced_words(words: list[str], tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every word with a space before it, end to end, and each word's number of ids.

    Words are encoded many at a time as one text, which is cut again where a token begins with a space.
    """
    tokenizer, spaced = _tokenizer(tokenizer_file)
    flat, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    for lo in range(0, len(words), 10_000):
        part = [" " + w for w in words[lo : lo + 10_000]]
        ids = np.array(tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        cuts = np.flatnonzero(spaced[ids])
        if len(cuts) == len(part):
            sizes.append(np.diff(np.append(cuts, len(ids))))
        else:  # an empty word, of texts that begin with a space, or one that the tokenizer splits off
            each = [np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids = np.concatenate(each)
            sizes.append(np.fromiter(map(len, each), dtype=np.int64, count=len(each)))
        flat.append(ids)
    return np.concatenate(flat), np.concatenate(sizes)


def _parts(text: str, size: int) -> Iterator[str]:
    """A long text in parts of about ``size`` characters that can be encoded apart: each but the first begins with a space between words."""
    lo = 0
    while cut := BETWEEN_WORDS.search(text, lo + size):
        yield text[lo : cut.start()]
        lo = cut.start()
    yield text[lo:]


def encoded_slices(texts: pa.Array, known: WordIds, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token ids of consecutive texts, from about ``size`` bytes of text at a time, and where in them texts end.

    A longer text comes in several such steps, and only the last one has its end.
    """
    for some in text_slices(texts, size):
        if len(some) > 1 or len(some[0] or "") <= size:
            ids, sizes = encode_texts(pa.array(some, pa.large_string()), known)
            yield ids, np.cumsum(sizes)
            continue
        for part in _parts(some[0], size):
            ids, _ = encode_texts(pa.array([part], pa.large_string()), known)
            yield ids, np.zeros(0, dtype=np.int64)
        yield np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one task's documents (doc_id, text), in their order, as a shard; returns its line of the manifest."""
    from pyspark import TaskContext

    vocabulary = _tokenizer(tokenizer_file)[0].get_vocab_size()
    width = 2 if max(vocabulary - 1, end_id) < 1 << 16 else 4
    store, root = fs.FileSystem.from_uri(folder)
    path, out = f"{root}/{uuid.uuid4().hex}.tokens", None
    known, written = WordIds(tokenizer_file), 0
    doc_ids, ends, nulls = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            store.create_dir(root, recursive=True)
            out = store.open_output_stream(path)
        for ids, end in encoded_slices(batch.column("text"), known):
            out.write(np.insert(ids, end, end_id).astype(f"<u{width}").tobytes())
            ends.append(written + end + np.arange(1, len(end) + 1))
            written += len(ids) + len(end)
        named = batch.column("doc_id").drop_null()
        nulls += batch.num_rows - len(named)
        doc_ids.append(named.to_numpy())
    if out is None:
        return
    doc_ids, ends = np.concatenate(doc_ids).astype(np.int64), np.concatenate(ends)
    least = int(doc_ids[0]) if len(doc_ids) else 0
    above = doc_ids.astype(np.uint64) - np.array(least).astype(np.uint64)
    index = EliasFano.encode(ends).to_bytes() + EliasFano.encode(above).to_bytes()
    out.write(index + FOOTER.pack(MAGIC, len(ends), nulls, least, width, len(index)))
    out.close()
    row = {"shard": [TaskContext.get().partitionId()], "path": [path], "documents": [len(ends)], "tokens": [int(ends[-1])]}
    yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))


class Shard:
    """Reads one shard: any document by its place, or all of them in order."""

    def __init__(self, folder: str, path: str):
        self.store, _ = fs.FileSystem.from_uri(folder)
        self.file = self.store.open_input_file(path)
        size = self.file.size()
        magic, self.documents, nulls, least, self.width, n_index = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.ends, rest = EliasFano.from_bytes(self.file.read_at(n_index, size - FOOTER.size - n_index))
        above = EliasFano.from_bytes(rest)[0].decode()
        self.doc_ids = [None] * nulls + (above + np.array(least).astype(np.uint64)).astype(np.int64).tolist()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` of the shard's id array."""
        return np.frombuffer(self.file.read_at((stop - start) * self.width, start * self.width), dtype=f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The token ids of the i-th document."""
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def digests(self, batch_ids: int = 4_000_000) -> Iterator[tuple[list, np.ndarray, np.ndarray, list[int]]]:
        """Document ids, starts, sizes and CRC-32 of the ids as 32-bit integers, for batches of documents."""
        bounds = np.concatenate([[0], self.ends.decode().astype(np.int64)])
        lo = 0
        while lo < self.documents:
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + batch_ids, side="right")) - 1)
            part = bounds[lo : hi + 1]
            data = memoryview(self.ids(int(part[0]), int(part[-1])).astype("<u4")).cast("B")
            at = ((part - part[0]) * 4).tolist()
            yield self.doc_ids[lo:hi], part[:-1], np.diff(part), [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            lo = hi


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Tokenise documents (doc_id, text) in ascending doc_id order into shards under ``folder``.

    Returns the manifest: one row per shard with its place in the order, path,
    documents and tokens.  Each document's ids end with ``end_id``; a null or
    empty text gives that id alone.  Documents without an id come first, and
    rows sharing an id are ordered by their text.  Other columns are ignored.
    No documents give an empty manifest.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(lambda batches: _write_shard(batches, folder, tokenizer_file, end_id), MANIFEST)
    return stored(manifest, "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """What the files of a manifest hold: doc_id, start (ids before the document), n_tokens, ids_crc32."""
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.withColumn("before", before)  # one row per shard
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for doc_ids, starts, sizes, sums in Shard(folder, row["path"]).digests():
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc_ids, starts + row["before"], sizes, sums)], schema=schema)

    return shards.repartition(max(1, manifest.count())).mapInArrow(digests, RESULT)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: where each document lies, its length and checksum."""
    return tokenise(read_table(spark, folder, "documents"))


def tokenise(documents: DataFrame) -> DataFrame:
    """Write documents to token files in the shared work folder and report what the files hold."""
    out = work_folder(documents.sparkSession, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(documents, tokenizer_file, out), out)
