"""Pipeline integration tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

ITEM = random_text(20, 1_000)
PASSAGE = random_text(60, 1_001)
CLEAN_TEXTS = {n: random_text(80, n) for n in range(100)}

# "blorg" is a placeholder for a toxic word.
TOXIC_TEXTS = {
    n: f"{random_text(40, n)} blorg {random_text(40, n + 500)} blorg"
    for n in range(100, 160)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC_TEXTS)) for n in range(10, 150)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_documents_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_removes_only_toxic_duplicate_and_contaminated_content(spark, folder):
    injected_texts = {
        200: CLEAN_TEXTS[1],
        201: f"{CLEAN_TEXTS[2]} and a tail",
        202: f"{random_text(50, 202)}.{PASSAGE}!",
        203: f"Second,{PASSAGE}?",
        204: f"{random_text(30, 204)} {ITEM.title().replace(' ', ' oops ', 2)}",
    }
    docs = make_documents_df(
        spark, (CLEAN_TEXTS | TOXIC_TEXTS | injected_texts).items()
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    encoded_by_id = collect_by_key(
        corpus_pipeline.run_pipeline(spark, folder), "doc_id"
    )
    assert {n: row.decoded for n, row in encoded_by_id.items()} == CLEAN_TEXTS | {
        202: injected_texts[202],
        203: "Second,?",
    }
    assert all(row.ids[:: row.n_tokens - 1] == [1, 2] for row in encoded_by_id.values())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS[:-1], random_text(50_000, 7)]
    docs = make_documents_df(
        spark, [*enumerate(texts, 300), (None, "no id"), *[(400, "twice")] * 2]
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    docs = with_conflicting_columns(
        docs, "score", "toxic", "kept", "found", "row", "matches", "ids", "a.b"
    )
    result_df = stage(spark, docs, folder)
    if stage is corpus_pipeline.as_token_ids:
        assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
            docs, "doc_id"
        )
    else:
        assert result_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(result_df)
        ) == set(collect_sorted_rows(docs))
    assert stage(spark, docs.limit(0), folder).collect() == []
