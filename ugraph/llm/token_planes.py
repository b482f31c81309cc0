"""Token ids on disk as compressed bit planes.

A corpus of token ids is one long sequence: the documents in ascending order of
``doc_id``, each followed by an end id.  It is stored in chunks of whole
documents.  Inside a chunk the ids are cut into blocks of fixed size; a block is
transposed, so that the first bits of all its ids lie together, then the second
bits, and so on.  High planes are nearly constant and compress to almost
nothing.  Each plane is compressed on its own with zstandard, and the chunk's
index says where every plane begins.

Chunks are rows of a Parquet table without further compression, so they can be
written to and read from any store Spark reaches, whole files at a time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ugraph.llm.text import batch_column
from ugraph.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
#: Planes of one bit for 32-bit ids; those that no id of a block uses are stored as empty.
PLANES = 32
#: Words that a Python worker remembers, at about 250 bytes each.
MAX_KNOWN_WORDS = 1_200_000
_ENDS_IN_MARK = re.compile(rb"[a-z][.,]\Z").search
_HAS_DIGIT = re.compile(b"[0-9]").search
_MARKS = ".,:;!?\"'()"
_CHUNK_SCHEMA = "part int, start long, n_ids long, doc_ids array<{key}>, lengths array<long>, planes array<long>, data binary"


def pack_block(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """The compressed bit planes of one block, lowest bit first."""
    highest = int(ids.max()).bit_length() if len(ids) else 0
    return [compressor.compress(np.packbits((ids >> np.uint32(bit)).astype(np.uint8) & 1).tobytes()) if bit < highest
            else b"" for bit in range(PLANES)]


def unpack_block(planes: list[bytes], n: int, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    ids = np.zeros(n, np.uint32)
    for bit, plane in enumerate(planes):
        if plane:
            bits = np.unpackbits(np.frombuffer(decompressor.decompress(plane), np.uint8), count=n)
            ids |= bits.astype(np.uint32) << np.uint32(bit)
    return ids


def pack_chunk(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Index (the length of every plane, block after block) and data of a chunk."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = [p for lo in range(0, len(ids), BLOCK_IDS) for p in pack_block(ids[lo:lo + BLOCK_IDS], compressor)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_chunk(n_ids: int, index: list[int], data: bytes) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    ends = np.concatenate([[0], np.cumsum(index, dtype=np.int64)])
    planes = [data[a:b] for a, b in zip(ends, ends[1:])]
    blocks = [unpack_block(planes[i * PLANES:(i + 1) * PLANES], min(BLOCK_IDS, n_ids - i * BLOCK_IDS), decompressor)
              for i in range(len(planes) // PLANES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words.

    White space always ends a piece in the vocabularies this is for, and is
    itself dropped, so a text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.separator = self._ids("0")
        if len(self.separator) != 1 or self._ids("a 0 b.") != [i for w in "a0b." for i in self._ids(w)]:
            raise ValueError("the tokenizer does not encode words on their own")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as packed unsigned 32-bit integers."""
        split = [t.lower().split() for t in texts]  # of bytes, lower() and split() change ASCII only
        if len(self.known) > MAX_KNOWN_WORDS:  # the words met first are the most frequent ones
            self.known = dict(islice(self.known.items(), MAX_KNOWN_WORDS // 2))
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words many at a time, with a digit between them to tell them apart.

        A full stop or comma after a letter is a piece of its own, so such words
        are learned without it.
        """
        marked = [w for w in words if _ENDS_IN_MARK(w)]
        if marked:
            bare = {w[:-1] for w in marked}.union(words, (b".", b",")).difference(marked)
            self._learn(list(filterfalse(self.known.__contains__, bare)))
            self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in marked)
            return
        single = [w for w in words if _HAS_DIGIT(w) or not w.isascii() and not w.decode().strip(_MARKS).isalpha()]
        alone = set(single)
        joined = [w for w in words if w not in alone]
        for lo in range(0, len(joined), 500):
            part = joined[lo:lo + 500]
            line = b" 0 ".join(part).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(cuts) != len(part) - 1:
                single += part
                continue
            data = ids.tobytes()
            starts, ends = [0, *(4 * (cuts + 1)).tolist()], [*(4 * cuts).tolist(), len(data)]
            self.known.update(zip(part, (data[a:b] for a, b in zip(starts, ends))))
        for lo in range(0, len(single), 1000):
            part = single[lo:lo + 1000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(part, found))


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def write_planes(documents: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Encode the documents and write their ids to ``path``, which must not exist yet."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(json.dumps(json.load(file)))
    key = documents.schema["doc_id"].dataType
    key_arrow = pa.list_(documents.select("doc_id").limit(0).toArrow().schema.field(0).type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part = _tokenizer(definition.value), TaskContext.get().partitionId()
        start, size, names, pending = 0, 0, [], []
        end = np.array([END_ID], np.uint32).tobytes()

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pending), np.uint32)
            planes, data = pack_chunk(ids)
            lengths = [len(p) // 4 for p in pending]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start]), pa.array([len(ids)]), pa.array([names], key_arrow),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.int64())),
                 pa.array([data], pa.binary())], ["part", "start", "n_ids", "doc_ids", "lengths", "planes", "data"])

        for batch in batches:
            texts = batch_column(batch, "text").cast(pa.binary()).fill_null(b"")
            ids = batch_column(batch, "doc_id").to_pylist()
            for lo in range(0, len(texts), 256):
                for name, packed in zip(ids[lo:lo + 256], tokenizer.encode(texts[lo:lo + 256].to_pylist())):
                    names.append(name)
                    pending.append(packed + end)
                    size += len(packed) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk()
                        start, size, names, pending = start + size, 0, [], []
        if pending:
            yield chunk()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _CHUNK_SCHEMA.format(key=key.simpleString()))
     .write.option("compression", "none").parquet(path))


def read_planes(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids written at ``path`` back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``token_ids``.
    """
    return _read(spark, path, "token_ids array<long>", lambda ids: ids, pa.list_(pa.int64()))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_planes``, with ``ids_crc32`` of the ids (little-endian, 32 bits each) in place of the ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())


def _read(spark: SparkSession, path: str, field: str, value, kind: pa.DataType) -> DataFrame:
    chunks = spark.read.parquet(path)
    key = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    # A sum for each partition written; there are as many as files, not as documents.
    sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist()))
    name = field.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_chunk(row["n_ids"], row["planes"], row["data"])
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch_column(batch, "doc_ids").type.value_type),
                     pa.array(starts + row["start"] + before[row["part"]]), pa.array(row["lengths"], pa.int64()),
                     pa.array([value(ids[a:b]) for a, b in zip(starts, ends)], kind)],
                    ["doc_id", "start", "n_tokens", name])

    return chunks.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, {field}")


def document_planes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and return where each document lies and a checksum."""
    path = new_work_dir(spark, "token_planes")
    write_planes(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_dir)
    return read_checksums(spark, path)
