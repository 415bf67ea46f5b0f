"""Helpers the text operators share: words, row identity and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.session import scratch_folder

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
GAP = r"[\x20\x09-\x0D]+"


def whole_text(text: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text, GAP), "")


def bound(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once, however often later columns use it.

    Catalyst copies a projected expression into each of its uses. A generator
    of exactly one row keeps a costly one, such as splitting a text, in place.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def only(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``documents`` that ``keys`` (``doc_id``, ``text_hash``) names, each once, with all columns."""
    named = documents.select(
        F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("hash")
    )
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    kept = named.join(keys.select("doc_id", "text_hash"), same, "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("document.*")


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to the shared scratch folder and read them back.

    This cuts lineage: a lost executor costs a read, not a recomputation, and
    row ids drawn before the write stay fixed. The table read back has a known
    size in bytes, from which Spark chooses its joins. A table without a
    ``folder`` of its caller goes away when the application ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table") if folder is None else f"{folder}/{df._jdf.hashCode() & 0xFFFFFFFF:08x}"
    df.write.parquet(path)
    if folder is None:
        files, at = _file_system(spark, path)
        files.deleteOnExit(at)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A shared folder for tables that are needed only inside the block."""
    folder = scratch_folder(spark, "work")
    try:
        yield folder
    finally:
        files, at = _file_system(spark, folder)
        files.delete(at, True)
