"""Token ids as length-delimited binary records, with an index for reads in any order.

A folder holds ``part-NNNNN.bin`` files and a Parquet table ``index``.  Each record is framed as

    length          8 bytes, little-endian
    check of length 4 bytes, masked CRC-32
    payload         ``length`` bytes
    check           4 bytes, masked CRC-32 of the payload

and a payload is 1 byte id width (2 or 4), 1 byte "has doc_id", 8 bytes ``doc_id``, then the ids, all
little-endian.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tablewarden.llm.batches import give_back_memory, keep_for_later_tasks, small_batches
from tablewarden.llm.words import SPACED, Words, same_bytes, word_batches

PAYLOAD = "<BBq"
INDEX = "part int, file string, position long, length long, doc_id long, n_tokens long, tokens_before long"


def masked_crc(data: bytes) -> int:
    """A CRC that stays useful when the data itself holds CRCs: rotated and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never joins pieces across white space, so a text's ids are its words' ids in
    order.  About ``remember`` words are kept between batches (some 40 bytes each) and found by their hash.
    A word that isn't the kept one with its hash, and any above ``longest`` bytes, is encoded by itself.
    """

    def __init__(self, path: str, remember: int = 2_000_000, longest: int = 1000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only take it from others
        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.remember, self.longest = remember, longest
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids, self.letters = np.zeros(0, np.uint64), np.zeros(0, self.width), np.zeros(0, np.uint8)
        self.known = np.zeros((0, 4), np.int32)  # of each word: its ids' start and number, its letters' start and number

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all of them."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        return count, np.fromiter(chain.from_iterable(ids), self.width, int(count.sum()))

    def learn(self, hashes: np.ndarray, words: Words, at: np.ndarray, step: int = 10_000) -> None:
        """Encode and keep the words at the positions ``at``, ``step`` at a time; long ones are kept as empty."""
        size = len(self.ids), len(self.letters)
        counts, flat, texts = [], [self.ids], []
        for lo in range(0, len(at), step):
            some = [words.word(i) if words.end[i] - words.start[i] <= self.longest else b"" for i in at[lo : lo + step]]
            count, ids = self.ids_of([w.decode() for w in some])
            counts.append(count)
            flat.append(ids)
            texts += some
        count, letters = np.concatenate(counts), np.fromiter(map(len, texts), np.int32, len(texts))
        new = np.stack([size[0] + np.cumsum(count) - count, count, size[1] + np.cumsum(letters) - letters, letters], 1)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.known = np.insert(self.hashes, place, hashes), np.insert(self.known, place, new, 0)
        self.ids, self.letters = np.concatenate(flat), np.append(self.letters, np.frombuffer(b"".join(texts), np.uint8))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for NULL."""
        for _, _, words in word_batches(texts, SPACED, 4 << 20):
            distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.hashes) > self.remember:
                self.forget()
            place = np.searchsorted(self.hashes, distinct)
            new = np.append(self.hashes, np.uint64(0))[place] != distinct
            new |= place == len(self.hashes)
            if new.any():
                self.learn(distinct[new], words, example[new])
                place = np.searchsorted(self.hashes, distinct)
            start, count, letter, letters = self.known[place].T[:, which]
            same = letters == words.end - words.start
            lo, hi = words.offsets[[0, -1]]
            same[same] = same_bytes(words.data[lo:hi], words.start[same] - lo, self.letters, letter[same], letters[same])
            ids, others = self.ids, np.flatnonzero(~same)
            if len(others):
                count[others], more = self.ids_of([words.word(i).decode() for i in others])
                start[others] = len(ids) + np.cumsum(count[others]) - count[others]
                ids = np.append(ids, more)
            ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
            ids = ids[np.repeat(start - ends[:-1], count) + np.arange(ends[-1])]
            edges = ends[words.first]
            yield from (ids[a:b] for a, b in zip(edges, edges[1:]))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 1) -> None:
    """Encode every text and write the records in ascending ``doc_id`` order.

    ``folder`` is a new folder on storage that all executors share (a path or URI that Arrow opens).
    ``tokenizer`` is the file of a tokenizer that drops white space.  Rows are range-sorted by
    ``doc_id``, NULL first; rows with the same id follow each other by text hash.  NULL text is an empty
    text, which has only the end id.  A task writes its file under a name of its own and renames it when
    complete, so a task that runs twice leaves one whole file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        context = TaskContext.get()
        part, name = context.partitionId(), f"part-{context.partitionId():05d}.bin"
        store, root = fs.FileSystem.from_uri(folder)
        draft = f"{root}/.{name}.{context.taskAttemptId()}"
        encoder = keep_for_later_tasks(WordEncoder, tokenizer)  # later tasks know the words of earlier ones
        last = [] if end_id is None else [end_id]
        position = before = 0
        out = None
        for batch in batches:
            rows = []
            out = out or store.open_output_stream(draft)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(ids, np.array(last, encoder.width))
                payload = struct.pack(PAYLOAD, encoder.width.itemsize, doc_id is not None, doc_id or 0) + ids.tobytes()
                length = struct.pack("<Q", len(payload))
                out.write(b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))]))
                rows.append((part, name, position, len(payload), doc_id, len(ids), before))
                position, before = position + len(payload) + 16, before + len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), *[pa.int64()] * 5))],
                [c.split()[0] for c in INDEX.split(", ")],
            )
        if out:
            out.close()
            store.move(draft, f"{root}/{name}")
        give_back_memory()

    small_batches(docs)
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), "tie")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "tie")
        .select("doc_id", "text")
        .mapInArrow(write, INDEX)
        .write.parquet(f"{folder}/index")
    )


def read_record(file: pa.NativeFile, position: int) -> tuple[int | None, np.ndarray]:
    """The ``doc_id`` and ids of the record at ``position``; raises ``ValueError`` if it is damaged."""
    file.seek(position)
    head = file.read(12)
    length, check = struct.unpack("<QI", head)
    if masked_crc(head[:8]) != check:
        raise ValueError(f"damaged length at {position}")
    payload, check = file.read(length), struct.unpack("<I", file.read(4))[0]
    if masked_crc(payload) != check:
        raise ValueError(f"damaged record at {position}")
    width, has_id, doc_id = struct.unpack_from(PAYLOAD, payload)
    return doc_id if has_id else None, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(PAYLOAD))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, with ``start``: the number of ids in all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")
    )
    return index.join(parts, "part").withColumn("start", F.col("offset") + F.col("tokens_before")).drop("offset")


def read_tokens(records: DataFrame, folder: str, columns: str, make) -> DataFrame:
    """Read the records that ``records`` (rows of the index, in any order) names.

    Each gives a row ``make(index row, doc_id, ids)`` with the given columns.
    """

    schema = to_arrow_schema(StructType.fromDDL(columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = file = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], store.open_input_file(f"{root}/{row['file']}")
                out.append(make(row, *read_record(file, row["position"])))
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return records.mapInArrow(read, columns)


def token_digest(row: dict, doc_id: int | None, ids: np.ndarray) -> dict:
    """What a reader checks: where a document's ids start, how many there are, and their checksum."""
    return {"doc_id": doc_id, "start": row["start"], "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}


def encode_and_read_back(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the records of ``docs`` in a new folder below ``folder`` and return the digest of each, read from the files."""
    folder = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, folder, tokenizer)
    return read_tokens(read_index(docs.sparkSession, folder), folder, "doc_id long, start long, n_tokens long, ids_crc32 long", token_digest)
