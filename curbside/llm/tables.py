"""Readers for the corpus tables in a data directory, and helpers for their text and label columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOLDOUT_ID_MODULUS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` with all their columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return a hash of ``text``, used to distinguish rows with the same ``doc_id`` but different text."""
    return F.xxhash64(text_bytes())


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the text's ``digest``, and ``text`` cast to binary."""
    return documents.select(
        F.col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout split, based on a hash of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_ID_MODULUS).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from ``labels``, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )
