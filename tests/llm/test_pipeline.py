from collections import Counter

import pytest

import corpus_pipeline
from msgscan.llm.tables import SCHEMAS, read_table
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns
from tests.support import collect_rows, read_table_rows

COPY, NEAR_COPY, LEAK, JUNK = range(5_000, 5_004)


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory) -> dict[str, list[dict]]:
    """Return the input and each stage's output for the sample corpus plus edge cases and synthetic defects."""
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    good_texts = sorted(
        {
            texts[row["doc_id"]]
            for row in read_table_rows(small_dir, "labels")
            if row["quality"]
        },
        key=len,
    )
    defect_rows = [
        (COPY, good_texts[-1]),
        (NEAR_COPY, good_texts[-1] + " The end."),
        (
            LEAK,
            " ".join(
                item["text"] for item in read_table_rows(small_dir, "benchmark")[:3]
            ),
        ),
        (JUNK, "buy### now$$$ " * 50),
    ]
    injected_df = create_small_df(
        spark,
        [(*row, None, None, None) for row in defect_rows + make_edge_case_rows()],
        SCHEMAS["documents"],
    )
    docs = with_conflicting_columns(
        read_table(spark, small_dir, "documents").union(injected_df)
    )
    results = {"input": collect_rows(docs)}
    output_dir = tmp_path_factory.mktemp("stages")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = collect_rows(docs)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_removes_target_defects_and_keeps_most_rows(stages):
    defects = {
        "quality": {JUNK},
        "near_duplicates": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
    }
    for prev_stage, stage in zip(stages, defects):
        removed = ids(stages[prev_stage]) - ids(stages[stage])
        assert set(removed) & {COPY, NEAR_COPY, LEAK, JUNK} == defects[stage]
        assert removed.total() < 0.25 * len(stages[prev_stage])


def test_preserves_row_values_and_extra_columns(stages):
    assert all(row in stages["input"] for row in stages["mixing"])


def test_mixed_corpus_meets_budget_and_is_tokenized(stages):
    def count_words(rows):
        return sum(len((row["text"] or "").encode().split()) for row in rows)

    assert count_words(stages["mixing"]) == pytest.approx(
        1.5 * count_words(stages["decontamination"]), rel=0.1
    )
    assert ids(stages["token_ids"]) == ids(stages["mixing"])


def test_empty_input(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
