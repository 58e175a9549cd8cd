"""From stored documents to token ids for training.

Documents pass five stages: low quality goes, then exact copies, then near
copies; what is left is sampled to a balanced mix and encoded.  Each stage's
result is written as Parquet and read again by the next, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm import bpe, exact, mixing, quality, simhash
from suiro.llm.storage import stored
from suiro.sources.tables import scan


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the stored labels, doesn't reject."""
    return quality.drop_low_quality(docs, scan(spark, sf_dir, "labels", ["doc_id", "quality"]))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact.drop_exact_duplicates(docs, keep="largest")


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flattened shares of sources, languages and topics."""
    return mixing.mix(docs).select(*docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document; ``intact`` tells whether they decode to its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks, decoded="decoded")
    text = F.coalesce("text", F.lit("")).cast("binary")
    count = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", "lang", "source", count.alias("n_tokens"), "ids", (F.col("decoded") == text).alias("intact"))


STAGES = [
    ("quality classifier", quality_stage),
    ("exact dedup", exact_stage),
    ("near-duplicate removal", near_stage),
    ("mixing to target weights", mixing_stage),
    ("byte-level BPE", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = scan(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
