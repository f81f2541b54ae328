"""The corpus jobs with their production settings, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import bpe, mixing
from crease.llm.html_text import article_text
from crease.llm.mixing import sized_documents
from crease.llm.near_copies import near_copy_groups
from crease.llm.near_vectors import near_vector_groups
from crease.llm.nearest import nearest
from crease.llm.packing import pack, token_pieces
from crease.llm.phrases import collocations
from crease.llm.resampling import resample
from crease.llm.secret_scan import scan_secrets
from crease.llm.sharding import assign_shards, rendezvous_shard
from crease.llm.warc import new_archive_folder, read_archive, write_archive
from crease.llm.whitening import whiten
from crease.session import written


def vocabulary(folder: str | None = None) -> str:
    """The 50,257-token byte-level BPE vocabulary in a folder of tokenizers, TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs share at least 90% of their union."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes from each document, with sources weighing 5, 2, 1 in turn."""
    sized = sized_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    mix, plan = mixing.mix_sources(sized, weights=(5, 2, 1))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    targets = spark.createDataFrame([(s if isinstance(s, str) else None, int(n), float(t)) for s, n, t in zip(plan["source"], plan["size"], plan["target"])],
                                    "name string, source_size long, target double")
    return (sized.join(taken, "row", "left").join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight equal shards by document id, each document's place in its shard, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, ["doc_id"], [1.0] * 8).withColumn("grown_shard", rendezvous_shard(["doc_id"], [1.0] * 9))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0", k=20)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.98 or more."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.98)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", article_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as written to a WARC archive and read back from it."""
    archive = new_archive_folder(spark)
    manifest = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archive(manifest, archive, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, each ended by id 2, packed into as few sequences of at most 1,024 as the search finds."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary(), capacity=1024, end=2, with_tokens=False)
    return pack(written(pieces, "packing"), 1024, ["doc_id", "piece", "start", "length"])


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it holds more than 512 tokens."""
    counts = bpe.token_counts(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for a corpus like the documents labelled as good, and whether the draw keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", "importance", "kept")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys and other random strings."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ranks)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"), longest=5, least=100, top=2000)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight components of largest variance, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=8)
