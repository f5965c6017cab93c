"""Jobs that apply the operators to the corpus tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, caps, divergence, manifest, mixing, neardup, overlap, pivots, quality, sharding, tokens, toxicity, webtext
from tidemark.llm.tables import written

SHARDS = 24
END_OF_DOCUMENT = 1


def _tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes.

    A document's size is its UTF-8 bytes plus 8 for its length field; a null text has no bytes.
    Whole documents are dealt out and stored, and described from what was stored.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    rows = _documents(spark, data_dir).withColumns({"size": size, "text_hash": F.xxhash64(text)})
    placed = sharding.shard_by_bytes(rows, SHARDS, size="size", group="text_hash", row="doc_id")
    stored = written(spark, placed.drop("size", "text_hash"), "shards")
    return stored.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into searchable token files and describe each document from them."""
    path = os.path.join(tokenizer_dir or _tokenizer_dir(), "word_bpe_49k.json")
    return tokens.encode_and_read_back(_documents(spark, data_dir), path, END_OF_DOCUMENT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score_documents(_documents(spark, data_dir), _labels(spark, data_dir), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    return toxicity.score_toxicity(_documents(spark, data_dir), _labels(spark, data_dir))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings that carry the same label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return caps.link_vectors(vectors, row_id="vec_id", vector="embedding", label="label", least=0.93)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under five-word-shingle similarity of at least 0.8."""
    return neardup.near_duplicate_classes(_documents(spark, data_dir), similarity=0.8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest scores of every hundredth vector against all others.

    Components are scaled by 1024 and rounded down, so scores are whole numbers and ties are exact.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024)))
    found = pivots.top_products(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")),
                                is_query=F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return webtext.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: each document once per epoch it is in, flattened until a source repeats 1.25 times."""
    words = F.regexp_count("text", F.lit(r"\S+"))
    mixed = mixing.mix_sources(_documents(spark, data_dir), words, max_repeats=1.25)
    return mixed.select("doc_id", "source", "epoch", "block")


def byte_tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and check the way back."""
    path = os.path.join(tokenizer_dir or _tokenizer_dir(), "byte_bpe_50k.tiktoken")
    return bpe.encode_documents(_documents(spark, data_dir), path)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that it shares with a benchmark item, ten or more in a row, and the items."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = overlap.find_overlaps(_documents(spark, data_dir), items, window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the digest of the whole table, and show that a changed text is found.

    For about a fifth of the documents the proof is checked with a text whose letters A to Z were
    made small, as if the stored copy had been altered; these fail unless the text had no such letter.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = manifest.row_digest([altered if c == "text" else F.col(c) for c in columns])
    proofs = manifest.manifest(_documents(spark, data_dir), columns, extra={"found": F.when(changed, found)})
    folded = manifest.fold(F.coalesce("found", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the 200 terms that mark each source most."""
    return divergence.audit_sources(_documents(spark, data_dir))
