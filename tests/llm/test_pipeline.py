"""Tests that each corpus pipeline stage removes exactly the injected content it targets."""

import random

import pytest

import corpus_pipeline
from curbside.llm.tasks import materialize_and_clean_shuffle
from curbside.sources.tables import inline_table
from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.test_packing import padding_share


def _write_data_folder(spark, data_dir, rows, labels) -> str:
    documents_df = corpus.make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    inline_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: corpus.generate_text(rng, 150) for doc_id in range(400)}
    toxic_ids = set(range(0, 400, 8))
    low_quality_ids = set(range(1, 400, 8))
    # The toxic words and low-quality text are synthetic.
    texts |= {doc_id: f"grobnik {texts[doc_id]} zlurf" for doc_id in toxic_ids}
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in low_quality_ids
    }
    unique_text = texts[399]
    texts |= {
        397: texts[2],
        398: corpus.mutate_text(rng, texts[3], 1),
        399: f"{unique_text}<{texts[4][:400]}>",
    }
    labels = [
        (doc_id, int(doc_id not in low_quality_ids), int(doc_id in toxic_ids))
        for doc_id in range(300)
    ] + [(None, None, None)]
    input_dir = _write_data_folder(
        spark, tmp_path, [*texts.items(), (5, texts[5])], labels
    )

    df, remaining_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [toxic_ids, low_quality_ids, {397, 398}, set()],
        strict=True,
    ):
        input_dtypes, df, remaining_ids = (
            df.dtypes,
            materialize_and_clean_shuffle(stage(spark, df, input_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            df.dtypes == input_dtypes
            and {row.doc_id for row in df.collect()} == remaining_ids
        )

    expected_texts = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        399: f"{unique_text}<>"
    }
    assert_same_rows(
        df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected_texts.items()],
    )
    chunks = corpus_pipeline.pack_sequences(spark, df, input_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids and padding_share(
        chunks
    ) < 0.15


@pytest.mark.parametrize("texts, pieces", [([], 0), ([None, "", "x"], 3)])
def test_edge_case_documents_pass_through_without_labels(
    spark, tmp_path, texts, pieces
):
    input_dir = _write_data_folder(
        spark,
        tmp_path,
        [(doc_id or None, text) for doc_id, text in enumerate(texts)],
        [],
    )
    assert corpus_pipeline.run(spark, input_dir).count() == pieces
