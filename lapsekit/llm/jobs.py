"""Runnable jobs ``job(spark, tables_dir)`` over documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.alignment import align_tokens
from lapsekit.llm.byte_bpe import decode_ids, encode_texts
from lapsekit.llm.decontaminate import find_leaks
from lapsekit.llm.license_rules import scan_licenses
from lapsekit.llm.nearest import nearest_neighbours
from lapsekit.llm.packing import pack_documents
from lapsekit.llm.runs import find_runs, longest_run
from lapsekit.llm.similarity_join import near_duplicates
from lapsekit.llm.token_counts import count_tokens
from lapsekit.llm.toxicity import score_toxicity
from lapsekit.llm.url_filter import judge_urls
from lapsekit.llm.warc import payloads, read_warc, write_warc
from lapsekit.session import work_path


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with the offsets of toxic words."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the smallest id among its near-duplicates."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licences that each document states."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that documents hold, with edit distances and offsets."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archive_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to WARC archives, read these back and return what they hold."""
    path = path or work_path(spark, "warc")
    write_warc(_table(spark, tables_dir, "pages"), path)
    return payloads(read_warc(spark, path)).drop("payload")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer())


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or block every page by its URL."""
    return judge_urls(_table(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Count every document's tokens, using and filling the cache at ``cache_path``."""
    return count_tokens(_table(spark, tables_dir, "documents"), word_tokenizer(), cache_path or work_path(spark, "token-counts"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again and return digests of both."""
    decoded = decode_ids(encode_texts(_table(spark, tables_dir, "documents"), byte_ranks()), byte_ranks())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with digests of all runs and of the text without repetitions."""
    found = find_runs(docs).withColumn("longest", longest_run())
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def tokenizer_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a sentence-piece one in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
