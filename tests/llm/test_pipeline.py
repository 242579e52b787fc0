from __future__ import annotations

import corpus_pipeline
from basketry.llm.tables import read_corpus_table
from basketry.scaling.checkpoints import stage
from tests.helpers import make_df
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_random_text,
    add_dirty_data,
)


def write_tables(spark, output_dir, documents_df, labels, benchmark_items):
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = [make_random_text(n, 100 + 100 * n) for n in range(40)]
    # These texts are corrupted for the test.
    corrupted_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[::4]]
    benchmark_text = make_random_text(99, 40)
    injected_texts = [
        f"{clean_texts[1]}\n",
        f"{clean_texts[39]} end",
        f"{make_random_text(98, 200)} {benchmark_text}",
    ]
    labels = [(n, int(n < 40)) for n in range(50)]
    documents_df = add_dirty_data(
        make_documents_df(spark, clean_texts + corrupted_texts + injected_texts)
    )
    write_tables(spark, tmp_path, documents_df, labels, [(1, benchmark_text)])

    current_df, remaining_ids = read_corpus_table(
        spark, str(tmp_path), "documents"
    ), set(range(53))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_filter), dropped_ids in zip(
        filters, [range(40, 50), [1], [51], [52]], strict=True
    ):
        current_df = stage(apply_filter(spark, current_df, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert (current_df.dtypes, collect_by_id(current_df).keys()) == (
            documents_df.dtypes,
            remaining_ids,
        )
    assert {
        row.doc_id for row in pack(spark, current_df, str(tmp_path)).collect()
    } == remaining_ids


def test_empty_input_produces_empty_packing_plan(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents_df(spark, []), [], [])
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert plan_df.collect() == [] and plan_df.columns[-2:] == ["sequence_id", "offset"]
