"""From raw documents to packed training sequences: select for quality, drop near copies, mix sources, pack.

Each stage works on all that the one before it kept; what it returns is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm.mixing import mixed_documents
from crease.llm.near_copies import near_copy_groups
from crease.llm.packing import pack, token_pieces
from crease.llm.queries import vocabulary
from crease.llm.resampling import resample
from crease.llm.tables import possibly_among
from crease.session import written


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that resemble those labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return resample(docs, labels, names=("_importance", "_chosen")).filter("_chosen").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word runs share at least 80% of their union: that of the smallest id.

    Of rows that repeat both id and text, one is kept.
    """
    others = near_copy_groups(docs, n=5, percent=80).filter("component_id != doc_id").select("doc_id")
    repeated = written(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id").join(others, "doc_id", "left_anti"), "repeated")
    once = docs.join(others.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    firsts = possibly_among(docs, "doc_id", repeated).join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(firsts.select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """1.5 times the corpus, with sources weighing 5, 2, 1 in turn and none taken more than twice."""
    return mixed_documents(docs, weights=(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in sequences of at most 1,024 tokens."""
    pieces = token_pieces(docs, vocabulary(), capacity=1024, end=2, with_tokens=False)
    return pack(written(pieces, "packing"), 1024, ["doc_id", "piece", "start", "length", "ids_crc32"])


STAGES = [("select_quality", select_quality), ("drop_near_copies", drop_near_copies), ("mix_sources", mix_sources), ("pack_sequences", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
