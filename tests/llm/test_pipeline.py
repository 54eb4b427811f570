import pyarrow as pa
import pytest

import corpus_pipeline
from modelyard.runtime import materialize_columns
from tests.helpers import read_raw_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_documents,
    make_toxic_text,
    make_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.mix_by_hand import reference_mix


def test_each_stage_affects_expected_documents(spark, tmp_path):
    toxic_ids = set(range(0, 300, 5))
    texts = [make_toxic_text(i) if i in toxic_ids else make_text(i) for i in range(300)]
    texts += [make_text(1), make_text(500, 3000), f"{make_text(500, 3000)} more"]
    docs = make_documents(
        [(i, text, "rare" if i < 30 else "common") for i, text in enumerate(texts)]
    )
    labels = pa.Table.from_pylist(
        [{"doc_id": i, "toxic": int(i in toxic_ids)} for i in range(250)], LABELS_SCHEMA
    )
    corpus_dir = write_corpus(tmp_path, docs, labels)

    df, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert df.columns == docs.column_names
        df = materialize_columns(
            stage(
                spark, add_conflicting_columns(df, "score", "epoch", "ids"), corpus_dir
            )
        )
        ids_by_stage[name] = sorted(row.doc_id for row in df.select("doc_id").collect())

    assert ids_by_stage["toxicity"] == sorted(set(range(303)) - toxic_ids)
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["exact_dedup"]) == {1}
    assert set(ids_by_stage["exact_dedup"]) - set(
        ids_by_stage["simhash_near_dedup"]
    ) == {302}
    assert (
        set(ids_by_stage["source_mixing"]) < set(ids_by_stage["simhash_near_dedup"])
        and ids_by_stage["source_mixing"].count(2) > 1
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["source_mixing"]
    assert df.filter("NOT round_trip OR n_tokens <> size(ids)").isEmpty()


def test_pipeline_runs_end_to_end_on_edge_cases(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and all(row.ids[0] == 1 and row.ids[-1] == 2 for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_returns_only_input_rows_on_edge_cases(spark, odd_dir, name, stage):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = stage(spark, add_conflicting_columns(docs), odd_dir)
    common_columns = [column for column in docs.columns if column in result.columns]
    rows = result.select(common_columns).collect()
    assert set(rows) <= set(docs.select(common_columns).collect())
    # Five of the 19 rows have duplicate text. Three more differ from another row only in ASCII case or whitespace.
    expected = {
        "toxicity": 19,
        "exact_dedup": 14,
        "simhash_near_dedup": 11,
        "sentencepiece": 19,
    }
    assert (
        len(rows)
        == (
            expected
            | {"source_mixing": len(reference_mix(read_raw_rows(odd_dir, "documents")))}
        )[name]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_empty_input_returns_empty_output(spark, empty_dir, name, stage):
    assert stage(
        spark, spark.read.parquet(f"{empty_dir}/documents.parquet"), empty_dir
    ).isEmpty()


def test_mix_matches_reference_order_and_rarely_has_adjacent_duplicates(
    spark, data_dir
):
    mixed_df = corpus_pipeline.mix(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    ids = [row.doc_id for row in mixed_df.collect()]
    assert ids == [
        doc_id
        for _, doc_id, _ in sorted(reference_mix(read_raw_rows(data_dir, "documents")))
    ]
    assert (
        sum(first == second for first, second in zip(ids, ids[1:]))
        < (len(ids) - len(set(ids))) / 10
    )
