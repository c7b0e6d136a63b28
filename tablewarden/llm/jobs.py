"""Corpus jobs: each takes ``(spark, data_dir)``, reads whole tables and returns one row per input row.

They run the operators with production parameters and turn their results into compact digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import decontaminate, language, mixing, near_duplicates, neighbours, quality, repeats, secrets, simhash, tokens, warc
from tablewarden.session import shared_dir
from tablewarden.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is low-quality or toxic, and whether a corpus should reject it."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score_documents(docs, _read(spark, data_dir, "labels"))
    return scored.select("doc_id", "p_text", "site_rate", "p_reject", (F.col("p_reject") > 0.5).alias("rejected"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("found.item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), F.col("found.n_hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), _sha256(F.array_join(items, ",")).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixing.mix_sources(_read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as token ids in binary record files, read back from them."""
    return tokens.encode_and_read_back(_read(spark, data_dir, "documents"), shared_dir(spark), tokenizer_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    net = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), F.col("prediction.lang").alias("lang_pred"), "prediction.score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials, by a ledger that starts empty."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.secret_findings(docs, secrets.scan_unseen(docs))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    spans = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        _sha256(spans(F.filter("findings", lambda f: f.kind.isin(*base)))).alias("base_sha256"), spans("findings").alias("spans"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and how many other texts it is linked to."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links", "n_copies")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a WARC record, read back from the archives."""
    folder = f"{shared_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_read(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without passages that begin earlier in the corpus."""
    kept = repeats.remove_repeats(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    found = simhash.simhash_groups(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
