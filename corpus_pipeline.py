"""From raw documents to packed training sequences.

Rejects poor text, removes equal and nearly equal documents, mixes the sources
and packs what is left. Each stage reads what the one before it wrote, so that a
failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import quality_model
from skytally.llm.exact_dedup import deduplicate
from skytally.llm.jobs import byte_tokenizer_file
from skytally.llm.mixing import mixed_documents
from skytally.llm.near_dedup import group_near_duplicates
from skytally.llm.packing import pack_documents
from skytally.llm.rows import only, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``labels``, scores 0.5 or more."""
    model = quality_model.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # The score must not replace a column that the documents have already.
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality_model.score_quality(whole, model).where("quality_score >= 0.5").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return only(docs, deduplicate(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return only(docs, group_near_duplicates(docs).where("stays"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs, byte_tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
