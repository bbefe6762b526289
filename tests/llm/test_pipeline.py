from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.corpus import (
    DOCUMENT_COLUMNS,
    DOCUMENT_KEY_EXPR,
    select_documents,
    read_documents,
)
from starmart.sources.scratch import spool
from starmart.sources.stored import StoredTable
from tests.failures import losing_shuffle_files
from tests.llm.corpora import SYLLABLES, mutate_text, generate_text, write_documents

STAGES = dict(corpus_pipeline.STAGES)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_stage_outputs_are_correct_despite_executor_loss(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 100 + n, lang), lang, f"s{n % 4}")
        for n, lang in zip(range(90), 30 * list(SYLLABLES))
    ]
    dirty_rows = [
        (100, "1234 5678", "en", "s0"),
        (101, None, None, None),
        (102, clean_rows[0][1].upper(), "en", "s0"),
        (103, mutate_text(clean_rows[3][1], "near", 1) + " more", "en", "s1"),
    ]
    input_dir = write_documents(tmp_path, clean_rows + dirty_rows)
    output_dir = f"{tmp_path}/stages"
    with losing_shuffle_files(spark, times=40):
        layout = corpus_pipeline.run(spark, input_dir, output_dir).collect()
    ids_by_stage = {
        name: Counter(
            row.doc_id for row in StoredTable(spark, output_dir, name).read().collect()
        )
        for name in STAGES
    }

    assert ids_by_stage["language_id"] == Counter([*range(90), 102, 103])
    assert ids_by_stage["exact_dedup"] == Counter([*range(1, 90), 102, 103])
    assert ids_by_stage["jaccard_join"] == Counter([*range(1, 90), 102])
    assert ids_by_stage["source_mixing"].keys() < ids_by_stage[
        "jaccard_join"
    ].keys() and set(ids_by_stage["source_mixing"].values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in layout if row.piece == 0)
        == ids_by_stage["source_mixing"]
    )
    assert all(len(row.ids) == 2 * row.length for row in layout)
    assert corpus_pipeline.run(spark, input_dir, output_dir).collect() == layout


def test_select_documents_shuffles_text_once(spark, sample, many_partitions):
    docs_df = read_documents(spark, sample)
    selected_df = select_documents(
        docs_df, spool(docs_df.selectExpr(f"{DOCUMENT_KEY_EXPR} AS identity"), "chosen")
    )
    assert (
        selected_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    ("name", "staying", "leaving"),
    [
        ("language_id", [5, 7, 7, 8, 8, None, HIGHEST], [1, 2, 3, 4]),
        ("exact_dedup", [2, 3, 4, 5, 6, 8, 8, None, LOWEST, HIGHEST], [1, 7]),
        ("jaccard_join", [1, 2, 3, 4, 5, 6, 7, 8, 8, None, LOWEST], [HIGHEST]),
        ("source_mixing", [5, 6, 6, 7, 7, 8, 8, 8, 8, None, LOWEST, LOWEST], [1, 2, 3]),
        ("packing", [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, None, LOWEST, HIGHEST], []),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd, nothing, name, staying, leaving
):
    result_df = STAGES[name](spark, odd, "")
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert Counter(staying) <= id_counts and not id_counts.keys() & set(leaving)
    assert name == "packing" or dict(result_df.dtypes) == DOCUMENT_COLUMNS
    assert STAGES[name](spark, nothing, "").count() == 0
