"""Queries that run each corpus operator with production settings on a full table in ``data_dir``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tallyhouse.llm import (
    bpe,
    extraction,
    pii,
    prefix_forest,
    token_files,
    tokenizing,
    url_filter,
)
from tallyhouse.llm.examples import personal_data
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule
from tallyhouse.sources import folders
from tallyhouse.workspace import make_temp_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 2048
NUM_NEIGHBORS = 20
QUERY_SAMPLE_INTERVAL = 20
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Spark's minimum file split is 4 MiB, which takes these operators seconds to process.
_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_TASK = 1 << 20


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(_resolve_vocabulary_path(tokenizer_dir, BYTE_RANKS_FILE))
    encoded = bpe.round_trip(load_corpus(spark, data_dir, "documents"), ranks)
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extraction.extract_main_text(load_corpus(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and read back token files; return each document's offset, token count and checksum."""
    tokenizer_file = _resolve_vocabulary_path(tokenizer_dir, BYTE_TOKENIZER_FILE)
    output_dir = make_temp_path(spark, "token_files")
    encoder = tokenizing.load_encoder(spark, tokenizer_file, EOS_TOKEN_ID)
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"), output_dir, encoder
    )
    tokenized = token_files.read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict with its matching URL rule and template."""
    is_bad = url_filter.is_likely_spam(col("url"), col("html"))
    classified = url_filter.filter_urls(
        _read_table(spark, data_dir, "pages"), URL_RULES, is_bad
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th vector."""
    vectors = _read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    neighbors = prefix_forest.find_nearest_neighbors(vectors, queries, NUM_NEIGHBORS)
    return neighbors.withColumnRenamed("neighbor_id", "vec_id")


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table, repartitioning it if its files are too small to use all cores."""
    df = _read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = folders.get_size_in_bytes(spark, f"{data_dir}/{table_name}.parquet")
    if _BYTES_PER_TASK < size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(min(parallelism, size_bytes // _BYTES_PER_TASK + 1))
    return df


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
