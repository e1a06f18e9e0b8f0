"""Queries that run the corpus operators on full tables in a data directory. Texts and token ids are output as digests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    chat,
    neighbours,
    packing,
    quality,
    repeats,
    syncmers,
    toxicity,
    warc,
)
from curbside.llm.bpe import ID_TYPE, BytePairCodec, tokenizer_path
from curbside.llm.jaccard import JaccardJoin
from curbside.llm.tables import (
    is_held_out,
    read_corpus_table,
    text_bytes,
    read_training_labels,
    sanitize_text,
)
from curbside.sources.scratch import scratch_folder

QUERY_ID_MODULUS = 50
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and the minimum id in its connected component (Jaccard >= 0.85)."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), words=4, threshold=0.85
    ).classes()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, using a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _apply_score_threshold(
        documents.select("doc_id", model.score().alias("score")),
        quality.QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passage count, using a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    assessed_df = documents.select("doc_id", model.assess().alias("found"))
    scored_df = assessed_df.select(
        "doc_id", "found.score", F.size("found.passages").alias("n_passages")
    )
    return _apply_score_threshold(scored_df, toxicity.TOXICITY_THRESHOLD, "n_passages")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    spans_df = repeats.find_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_bytes = F.length(text_bytes("document.text")).cast("long")
    return spans_df.withColumn(
        "kept", repeats.remove_spans("document.text", "spans")
    ).select(
        "document.doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the metadata parsed from each page's reconstructed WARC record."""
    archive_dir = f"{scratch_folder(spark, 'web')}/archive"
    warc.archive_pages(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
    )
    return warc.parse_records(warc.read_records(spark, archive_dir)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks_df = document_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.assign_chunks_to_sequences(chunks_df.drop("token_ids"))


def document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents for packing, returning ``doc_id, start, length, ids_crc32, doc_tokens, token_ids``."""
    codec = BytePairCodec(
        documents.sparkSession, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    chunks_df = packing.split_into_chunks(
        documents.select("doc_id", codec.encode("text").alias("token_ids")),
        DOCUMENT_END_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def conversation_digests(
    messages: DataFrame, template: chat.ChatTemplate = chat.DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations and return sizes and digests of the messages and loss-span text parsed back from each.

    SHA-256 digests of chunks cannot be combined, so this query, unlike the formatting step, needs each
    conversation in a single row. Only multi-chunk conversations incur the extra shuffle.
    """
    loss_text = template.read_masked(F.col("text"), F.col("loss_spans"))
    chunks_df = chat.format_conversations(messages, template).withColumn(
        "trained", loss_text
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "text", "trained")))
    concat_exprs = (
        F.array_join(sorted_chunks[name], "").alias(name)
        for name in ("text", "trained")
    )
    multi_chunk_df = (
        chunks_df.filter("NOT is_whole").groupBy("conv_id").agg(*concat_exprs)
    )
    conversations_df = (
        chunks_df.filter("is_whole")
        .select(*multi_chunk_df.columns)
        .union(multi_chunk_df)
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat_ws("\n", message["role"], message["text"], F.lit("")),
    )
    return conversations_df.withColumn(
        "messages", template.read_messages(F.col("text"))
    ).select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def compared_fingerprints(versions: DataFrame) -> DataFrame:
    """Return the fingerprint similarity of each ``text`` to its ``edited`` version and to the ``next`` document."""
    fingerprinter = syncmers.Syncmers()
    fingerprints_df = versions.select(
        "doc_id",
        F.length(sanitize_text()).cast("long").alias("n_chars"),
        F.sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        fingerprinter.fingerprint("text").alias("fingerprint"),
        fingerprinter.fingerprint("edited").alias("edited_fingerprint"),
        fingerprinter.fingerprint("next").alias("next_fingerprint"),
    )
    similarities = {
        f"near_{name}": syncmers.fingerprint_similarity(
            "fingerprint", f"{name}_fingerprint"
        )
        for name in ("edited", "next")
    }
    return fingerprints_df.withColumns(similarities).drop("next_fingerprint")


def _apply_score_threshold(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
