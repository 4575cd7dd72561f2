"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import wait

import pytest

import corpus_pipeline
from playmart.llm.queries import read_table
from playmart.session import running
from playmart.storage.scratch import materialize
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.corpus import make_corpus, with_conflicting_columns
from tests.llm.test_mixing import reference_targets
from tests.support import to_sorted_rows, get_shared_data_dir

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    shared_docs = with_conflicting_columns(
        read_table(spark, get_shared_data_dir("sf0.001"), "documents")
    )
    invalid_rows = [
        (-n, text, None, None, None)
        for n, text in enumerate([None, "", "42", "ωψχ"], 1)
    ]
    docs = shared_docs.union(shared_docs.filter("doc_id < 9")).union(
        make_corpus(spark, invalid_rows, EXTRA_COLUMNS_DDL)
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        outputs.append(docs.collect())
        assert (
            docs.dtypes == shared_docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
    filtered, exact_deduped, near_deduped = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:3]
    )
    assert filtered == dict(to_sorted_rows(shared_docs, "doc_id", "text"))
    exact_groups = test_exact_dedup.brute_force_dedup(filtered)
    assert sorted(row.doc_id for row in outputs[1]) == sorted(
        {row[1] for row in exact_groups}
    )
    near_groups = test_simhash.brute_force_clusters(exact_deduped)
    assert sorted(row.doc_id for row in outputs[2]) == sorted(
        {row[2] for row in near_groups}
    )

    words_before, words_after = Counter(), Counter()
    for word_counts, rows in ((words_before, outputs[2]), (words_after, outputs[3])):
        for row in rows:
            word_counts[row.source] += len(row.text.split())
    max_doc_words = max(len(text.split()) for text in near_deduped.values())
    for source, target in reference_targets(words_before).items():
        assert abs(words_after[source] - target) <= max_doc_words / 2 + 1
    assert (
        set(outputs[3]) < set(outputs[2]) and 1 < max(Counter(outputs[3]).values()) <= 3
    )
    assert Counter(row.doc_id for row in outputs[4]) == Counter(
        row.doc_id for row in outputs[3]
    )
    assert all(row.round_trip and row.n_pieces for row in outputs[4])


def test_result_is_unchanged_after_shuffle_output_loss(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = get_shared_data_dir("sf0.001")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with running(spark, [lambda: corpus_pipeline.run(spark, data_dir)]) as (future,):
        for _ in range(3):
            wait([future], timeout=2.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_rows(future.result()) == to_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(None, "a text", None, None, None)] * 2, [(None, 2, True)])],
    ids=["empty", "nulls"],
)
def test_pipeline_handles_empty_input_and_nulls(spark, tmp_path, rows, expected):
    make_corpus(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert to_sorted_rows(result, "doc_id", "n_pieces", "round_trip") == expected
