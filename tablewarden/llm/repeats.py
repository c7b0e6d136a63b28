"""Remove passages that repeat word for word anywhere in a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewarden.llm.words import SPACED, Words, word_batches
from tablewarden.operators.ordered import lineage_cut
from tablewarden.session import shared_dir

QUESTION = "part int, file string, keys binary, docs binary, starts binary"
ANSWER = "file string, step int, part int, yes binary"
NO_ID = (1 << 63) - 1
BLOCK, TWICE = 1, 2


def read_words(folder: str, file: str) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The documents of a stored file with their words, some megabytes at a time, always in the same order."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{file}") as source:
        for batch in pq.ParquetFile(source).iter_batches(batch_size=2000, columns=["doc_id", "text"]):
            for row, stop, words in word_batches(batch["text"], SPACED, 4 << 20):
                yield batch.slice(row, stop - row), words


def place_in_text(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that each word position lies in, and its distance from the text's first word."""
    owner = np.searchsorted(words.first, at, side="right") - 1
    return owner, at - words.first[owner]


def deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts the keys of each part together, and where each part begins."""
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))  # numpy sorts 16-bit numbers fastest
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def recall(keys: np.ndarray, parts: int, answers: dict[int, bytes]) -> np.ndarray:
    """The answers to the questions that ``keys`` asked, in the order of the keys."""
    order, edges = deal(keys, parts)
    yes = np.zeros(len(keys), bool)
    for part, bits in answers.items():
        count = edges[part + 1] - edges[part]
        yes[order[edges[part] : edges[part + 1]]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)
    return yes


def block_keys(folder: str, file: str, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all windows of ``n`` words in a file, the distinct ones in order, and marks of these.

    Mark ``BLOCK`` says that a window is a reference block (one in ``n``, from the text's start), ``TWICE`` that the file
    holds it more than once.
    """
    keys, blocks = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for _, words in read_words(folder, file):
        at, hashes = words.windows(n)
        keys.append(hashes)
        blocks.append(place_in_text(words, at)[1] % n == 0)
    keys = np.concatenate(keys)
    ordered = np.sort(keys)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    distinct, marks = ordered[first], np.where(np.diff(first, append=len(ordered)) > 1, TWICE, 0).astype(np.uint8)
    marks[np.searchsorted(distinct, np.sort(keys[np.concatenate(blocks)]))] |= BLOCK
    return keys, distinct, marks


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is one of the sorted ``known`` ones; most are ruled out by their first bits."""
    coarse = np.zeros(1 << 22, bool)
    coarse[known >> np.uint64(42)] = True
    yes = coarse[keys >> np.uint64(42)]
    maybe = np.flatnonzero(yes)
    if len(maybe):
        yes[maybe] = known[np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)] == keys[maybe]
    return yes


def first_places(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key (a row of 128 bits) occurs first, which of these every key equals, and whether it stands later than it."""
    order = np.lexsort((starts, docs, keys[:, 1], keys[:, 0]))
    new = np.append(True, (keys[order][1:] != keys[order][:-1]).any(1))[: len(order)]
    first, which = order[new], np.zeros(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return first, which, (docs != docs[first][which]) | (starts != starts[first][which])


def extended(words: Words, hit: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows that hold a hit block: the only ones that can repeat.  ``hit`` has a value for each block window."""
    block = window // 2
    near = np.zeros(len(words.hashes) + 1, np.int64)
    near[words.windows(block)[0][hit] + 1] = 1
    near = np.cumsum(near)
    at, hashes = words.windows(window)
    some = near[at + window - block + 1] > near[at]
    return at[some], np.stack([hashes[some], words.second_hashes(window)[some]], 1)


def remove_repeats(docs: DataFrame, window: int = 20, part_bytes: int = 32 << 20) -> DataFrame:
    """Each text without the words of any ``window`` words in a row that also begin earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or sooner in the same document; NULL ids come last.  Windows are judged
    on the input, not on what is left of it.  Rows that repeat a ``doc_id`` don't make each other's equal positions
    earlier.  NULL texts have no words.

    Every text is cut into reference blocks of half a window, so any repeated window holds a whole block of its
    earlier place.  All rolling windows of block length are looked up among the blocks.  Hits are extended
    to all windows around them, and of equal windows, by 128-bit digests, the first stays; the windows together
    make up the maximal repeats.

    Moving a row for each word would cost many times the corpus, so the corpus is written once to the shared
    folder, and each file asks in bulk: packed hashes go to the part that holds their range, and a bit for each
    comes back.  A file asks once for each distinct window, so a passage that very many documents share
    weighs no more than one per file.  A part is decided in memory, so there is one for every ``part_bytes`` of
    text at least, and it gets about one window for every two bytes at most.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by spaces.
    """
    spark, block = docs.sparkSession, window // 2
    folder = f"{shared_dir(spark).rstrip('/')}/passages-{uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").write.option("compression", "zstd").option("maxRecordsPerFile", 10_000).parquet(folder)
    stored = spark.read.schema("doc_id long, text string").parquet(folder)
    files = lineage_cut(stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum(F.octet_length("text")).alias("bytes")))
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(files.agg(F.sum("bytes")).first()[0] or 0) // part_bytes))

    def by_file(rows: DataFrame) -> GroupedData:
        """Rows by file in a fixed number of tasks: they are few, so adaptive execution would read all files in one."""
        return rows.repartition(parts, "file").groupBy("file")

    def ask(files: DataFrame, questions: Callable) -> DataFrame:
        """Send the questions of each file to their parts."""

        def run(table: pa.Table) -> pa.Table:
            file = table["file"][0].as_py()
            answers = {(s, p): y for s, p, y in zip(*(table[c].to_pylist() for c in ("step", "part", "yes"))) if s}
            keys, values, *place = questions(file, answers)
            order, edges = deal(keys, parts)
            some = [p for p in range(parts) if edges[p + 1] > edges[p]]
            pack = lambda x: [x[order[edges[p] : edges[p + 1]]].tobytes() for p in some]
            columns = [pack(values), *[pack(x) for x in place]]
            return pa.table([pa.array(some, pa.int32()), pa.array([file] * len(some), pa.string()), *[pa.array(c, pa.binary()) for c in columns]], [c.split()[0] for c in QUESTION.split(", ")])

        return by_file(files).applyInArrow(run, QUESTION)

    def answer(asked: DataFrame, step: int, decide: Callable) -> DataFrame:
        """Decide all questions of a part together and send the bits back."""

        def run(table: pa.Table) -> pa.Table:
            join = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
            yes, width = decide(join)
            ends = np.cumsum([len(k) // width for k in table["keys"].to_pylist()])
            bits = [np.packbits(x).tobytes() for x in np.split(yes, ends[:-1])]
            count = len(bits)
            return pa.table([table["file"], pa.array([step] * count, pa.int32()), table["part"], pa.array(bits, pa.binary())], ["file", "step", "part", "yes"])

        return lineage_cut(asked.groupBy("part").applyInArrow(run, ANSWER))

    def first_questions(file: str, _: dict) -> tuple:
        _, keys, marks = block_keys(folder, file, block)
        return keys, (keys >> np.uint64(32)).astype(np.uint32), marks, np.zeros(len(keys), "V0")

    def holds_block(join: Callable) -> tuple[np.ndarray, int]:
        """Whether a window equals a reference block elsewhere, or is one that a window elsewhere equals."""
        keys, marks = join("keys", np.uint32), join("docs", np.uint8)
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        blocks, repeated = np.zeros(len(count), bool), count > 1
        blocks[which[marks & BLOCK > 0]] = True
        repeated[which[marks & TWICE > 0]] = True
        return (blocks & repeated)[which], 4

    def candidates(file: str, answers: dict) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """The windows around hits: their first words in each batch of the file, and all hashes, documents and starts."""
        keys, distinct, _ = block_keys(folder, file, block)
        hit = among(keys, distinct[recall(distinct, parts, {p: y for (s, p), y in answers.items() if s == 1})])
        done, places = 0, []
        keys, docs, starts = [np.zeros((0, 2), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for batch, words in read_words(folder, file):
            count = len(words.windows(block)[0])
            at, hashes = extended(words, hit[done : done + count], window)
            done += count
            owner, start = place_in_text(words, at)
            places.append(at)
            keys.append(hashes)
            docs.append(batch["doc_id"].fill_null(NO_ID).to_numpy()[owner])
            starts.append(start.astype(np.uint32))
        return places, np.concatenate(keys), np.concatenate(docs), np.concatenate(starts)

    def second_questions(file: str, answers: dict) -> tuple:
        _, keys, docs, starts = candidates(file, answers)
        first, _, _ = first_places(keys, docs, starts)
        return keys[first, 0], keys[first], docs[first], starts[first]

    def begins_earlier(join: Callable) -> tuple[np.ndarray, int]:
        return first_places(join("keys", np.uint64).reshape(-1, 2), join("docs", np.int64), join("starts", np.uint32))[2], 16

    def cut(table: pa.Table) -> pa.Table:
        file = table["file"][0].as_py()
        answers = {(s, p): y for s, p, y in zip(*(table[c].to_pylist() for c in ("step", "part", "yes"))) if s}
        places, keys, docs, starts = candidates(file, answers)
        first, which, later = first_places(keys, docs, starts)
        repeated = later | recall(keys[first, 0], parts, {p: y for (s, p), y in answers.items() if s == 2})[which]
        done, out = 0, []
        for (batch, words), at in zip(read_words(folder, file), places):
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            at, done = at[repeated[done : done + len(at)]], done + len(at)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + window, -1)
            stays = np.cumsum(edge)[:-1] == 0
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                own = stays[words.first[i] : words.first[i + 1]]
                text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split()  # bytes split at ASCII white space
                out.append((doc_id, len(own), len(own) - int(own.sum()), b" ".join(compress(text, own.tolist())).decode()))
        columns = zip(*out) if out else ([],) * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"])

    none = files.select("file", F.lit(0).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("binary").alias("yes"))
    hits = answer(ask(none, first_questions), 1, holds_block)
    repeats = answer(ask(none.unionByName(hits), second_questions), 2, begins_earlier)
    return by_file(none.unionByName(hits).unionByName(repeats)).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
