"""End-to-end tests of the corpus pipeline on a synthetic corpus that exercises every stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 55)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(90)} | {
    90: f"{generate_text(90, 80)} {PASSAGE}"
}
# Synthetic low-quality and toxic documents; the last one in each group is left unlabelled.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", "$$ ") for doc_id in range(100, 131)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} you nitwit" for doc_id in range(200, 231)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: replace_words(CLEAN_DOCS[2], 40)}
BORROWER = {400: f"{generate_text(400, 70)} {PASSAGE} the end"}
LEAK = {500: f"{generate_text(500, 70)} {ITEM} the end"}


def write_tables(data_dir, documents=(), labels=(), items=()) -> str:
    for name, rows, schema in (
        ("documents", documents, {"doc_id": "bigint", "text": "string"}),
        ("labels", labels, {"doc_id": "bigint", "quality": "int", "toxic": "int"}),
        ("benchmark", items, {"item_id": "bigint", "text": "string"}),
    ):
        pq.write_table(
            make_arrow_table((dict(zip(schema, row)) for row in rows), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    edge_case_rows = make_edge_case_rows()
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | BORROWER
            | LEAK
        ).items(),
        *edge_case_rows,
    ]
    label_groups = ((CLEAN_DOCS, 1, 0), (LOW_QUALITY_DOCS, 0, 0), (TOXIC_DOCS, 1, 1))
    labels = [
        (doc_id, *flags)
        for texts, *flags in label_groups
        for doc_id in list(texts)[:-1]
    ]
    data_dir = write_tables(tmp_path, rows, labels, [(1, ITEM)])

    deduped_edge_cases = [row for row in edge_case_rows if row[1] != "oNE\n"]
    deduped_edge_cases.remove((8999, generate_text("repeated", 70)))
    trimmed_docs = {400: f"{generate_text(400, 70)} the end"}
    expected_by_stage = [
        [*(CLEAN_DOCS | DUPLICATE_DOCS | BORROWER | LEAK).items(), *edge_case_rows],
        [*(CLEAN_DOCS | BORROWER | LEAK).items(), *deduped_edge_cases],
        [*(CLEAN_DOCS | trimmed_docs | LEAK).items(), *deduped_edge_cases],
        *[[*(CLEAN_DOCS | trimmed_docs).items(), *deduped_edge_cases]] * 2,
    ]
    docs = input_df = documents(spark, rows)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=True
    ):
        assert_columns_preserved(docs, input_df)
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert_rows_equal(
            docs.select("doc_id", "text"),
            [(i, (t or "") if "ids" in docs.columns else t) for i, t in expected],
        )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "text"] and result.isEmpty()
