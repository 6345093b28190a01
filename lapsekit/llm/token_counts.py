"""Token counts per document, kept in a cache that is keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.tokens import drops_space, encoder

CONTEXT = 2048  # tokens
CACHE = "content binary, tokenizer string, n_tokens long"


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def _encode(tokenizer_path: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            counts = [len(encode(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([version] * len(counts)), pa.array(counts, pa.int64())],
                                  ["content", "tokenizer", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, context: int = CONTEXT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    Contents are known by the digest of their text, with runs of white space folded where
    the tokenizer drops them anyway.  Only distinct contents that the cache at
    ``cache_path`` lacks for this version of the tokenizer are encoded; their counts are
    appended to it.  A null text counts as empty.  Repeated rows and ids are kept.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    folded = F.trim(F.regexp_replace(text, "[ \\n]+", " ")) if drops_space(tokenizer_path) else text
    rows = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), folded.alias("text"))
    rows = rows.withColumn("content", F.unhex(F.md5("text")))
    known = _read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    misses = rows.groupBy("content").agg(F.first("text").alias("text")).join(known, "content", "left_anti")
    misses.mapInArrow(_encode(tokenizer_path, version), CACHE).write.mode("append").parquet(cache_path)
    # two jobs that append at once may both count the same content
    counts = _read_cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.drop("text").join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
