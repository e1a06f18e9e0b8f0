"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` table, and processes the full output of the previous stage. All stages except the last
preserve the input columns. Null and empty texts are scored normally and are not treated as
duplicates; duplicate rows are dropped by near-deduplication; and empty input yields no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import jaccard, packing, quality, repeats, toxicity
from curbside.llm.queries import document_pieces
from curbside.llm.tables import read_corpus_table, read_training_labels
from curbside.llm.tasks import materialize_and_clean_shuffle


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain significant toxic passages."""
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    )
    return docs.filter(model.assess()["score"] < toxicity.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose compression-based quality score is below the threshold."""
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return docs.filter(model.score() >= quality.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and recompute ``n_chars`` if present."""
    deduped_df = repeats.remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their chunks, with ``token_ids``, to sequences of 2048 tokens."""
    return packing.assign_chunks_to_sequences(document_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize_and_clean_shuffle(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("sequences", help="new Parquet folder for the result")
    parser.add_argument("--pad-id", type=int, default=0)
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    packing.assemble_sequences(
        run(spark, options.data_dir), options.pad_id
    ).write.parquet(options.sequences)


if __name__ == "__main__":
    main()
