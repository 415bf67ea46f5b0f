"""Ready-made jobs over a folder of tables, one per operator, with production parameters.

Each takes ``(spark, folder)``, reads whole tables and returns one row for each
document, piece or page. Their operators keep real outputs, such as texts and
spans; the jobs add checksums where a result has to be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import quality_model
from skytally.llm.chunk_dedup import remove_repeated_passages
from skytally.llm.exact_dedup import deduplicate
from skytally.llm.html_text import extract_text
from skytally.llm.mixing import mix_sources
from skytally.llm.near_dedup import group_near_duplicates
from skytally.llm.packing import pack_documents
from skytally.llm.quality_rules import labelled_good, score_documents
from skytally.llm.secret_scan import scan_secrets
from skytally.llm.set_join import join_similar
from skytally.llm.sharding import shard_documents
from skytally.llm.token_alignment import align_tokens, link_frequencies
from skytally.llm.vector_codes import codebook_digest, encode_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by repetition and by its likeness to text labelled good."""
    trusted = labelled_good(_table(spark, folder, "labels"))
    return score_documents(_table(spark, folder, "documents"), trusted)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the credentials in every document; a source owns the documents it delivered."""
    return scan_secrets(_table(spark, folder, "documents"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by the weights 5, 2 and 1 in turn, to as many words as there are."""
    return mix_sources(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays for every document, of all that equal it but for white space."""
    found = deduplicate(_table(spark, folder, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from labelled documents and score all of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit(documents, _table(spark, folder, "labels"))
    score = F.col("quality_score")
    return quality_model.score_quality(documents, model).select(
        "doc_id",
        quality_model.held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand elsewhere."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes."""
    return shard_documents(_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def byte_tokenizer_file() -> str:
    """The byte-level BPE tokenizer (JSON) in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), byte_tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = group_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    aligned = align_tokens(_table(spark, folder, "documents"), byte_tokenizer_file(), piece_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return link_frequencies(aligned.select("*", digest).drop("groups"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code every embedding in four bytes, with the error of its code and of its label's codes."""
    coded, books = encode_vectors(_table(spark, folder, "embeddings"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document among those that share most of their four-word shingles."""
    return join_similar(_table(spark, folder, "documents"))
