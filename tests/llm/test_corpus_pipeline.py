import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm.steps import store
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = make_text("item", 30)
REFLOWED_WORDS = words("reflowed", 120)
# Synthetic documents: clean ones, ones labelled as low quality, and one for each stage to remove.
DOCUMENTS = {
    **{
        doc_id: f"{make_text(doc_id, 40)}.\nshared footer of the site"
        for doc_id in range(40)
    },
    **{doc_id: "!! ".join(words(doc_id, 5) * 9).upper() for doc_id in range(40, 60)},
    60: "!! ".join(words(60, 5) * 9).upper(),
    61: f"{make_text(0, 40)}.",
    62: " ".join(REFLOWED_WORDS),
    63: "\n".join(
        " ".join(REFLOWED_WORDS[start : start + 30]) for start in range(0, 120, 30)
    ),
    64: f"{make_text(64, 40)} {BENCHMARK_ITEM}.",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(spark, DOCUMENTS.items()).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(
            spark,
            "doc_id long, quality int",
            [(doc_id, int(doc_id < 40)) for doc_id in range(60)],
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_expected_docs_with_edge_case_rows_and_columns(
    spark, data_dir
):
    edge_cases = [
        (None, make_text("no id", 40)),
        (70, None),
        (71, ""),
        (72, make_text(72, 60_000)),
        *[(73, make_text(73, 40))] * 2,
    ]
    input_df = corpus(spark, [*DOCUMENTS.items(), *edge_cases]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    docs, removed_ids = store(with_conflicting_columns(input_df)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(result.select("doc_id"))
                .collect()
            }
        )
        docs = result

    assert [removed_ids[0] - {70, 71}, *removed_ids[1:]] == [
        set(range(40, 61)),
        {61},
        {63, 73},
        {64},
    ]
    assert_conflicting_columns_preserved(docs)
    assert docs.where(F.col("text").contains("shared footer")).select(
        "doc_id"
    ).collect() == [(0,)]
    assert docs.where(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed_df.where("piece = 0").count() == docs.count()


def test_run_packs_docs_that_pass_all_stages(spark, data_dir):
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == [*range(40), 62]


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = store(corpus(spark, []))
    assert [
        stage(spark, empty_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
