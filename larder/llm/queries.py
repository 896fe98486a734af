"""The text operators applied to the tables of a folder, each with production settings.

Every function takes (spark, folder) and returns one row per document or piece of it, with
digests of what the operator made.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (exact, importance, language, likelihood, manifest, packing, passages, phrases, secret_scan,
                        token_counts, token_store)
from larder.session import fresh_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK = "item_id bigint, text string"
TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int):
    """The checksum of a document's id, by which rows are held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a subword lattice learned from nine tenths of them."""
    return likelihood.score_documents(_documents(spark, root), _tokenizer("piece_bpe_32k.model"), _remainder(10) == 0)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item."""
    items = spark.read.schema(BENCHMARK).parquet(f"{root}/benchmark.parquet")
    return phrases.contamination(_documents(spark, root), items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a network trained on two thirds of the labelled ones."""
    docs = _documents(spark, root).withColumn("held_out", _remainder(3) == 1)
    found = language.identify(docs, language.fit(docs.where("not held_out")))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(_documents(spark, root), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece."""
    pieces = packing.pack(_documents(spark, root), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids, written to a token store and read back through its index."""
    path = fresh_dir(spark, "token_store")
    token_store.write_store(_documents(spark, root), path, _tokenizer("byte_bpe_50k.json"))
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays for every document."""
    return exact.exact_duplicates(_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per known form, and all spans."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return secret_scan.find_secrets(_documents(spark, root)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn towards the word use of the benchmark, with every document's weight."""
    target = spark.read.schema(BENCHMARK).parquet(f"{root}/benchmark.parquet")
    return importance.resample(_documents(spark, root), target)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof of being in the table, tried on a third of them with capitals put in lower case."""
    digest = lambda text: manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = _documents(spark, root).select(
        "doc_id", "lang", digest(F.col("text")).alias("leaf"),
        F.when(_remainder(3) == 0, digest(lowered)).alias("altered"))
    proven = manifest.prove(rows, digest="leaf", group="lang", key="doc_id")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that start earlier in the corpus."""
    return passages.remove_repeats(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
