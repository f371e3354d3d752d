import pytest

from msgscan.llm.selection import bloom_anti_join
from tests.llm.corpora import sort_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "words", [1, 40, 1_000], ids=["no filter", "many false positives", "a roomy filter"]
)
def test_bloom_anti_join_is_exact_for_any_filter_size(spark, as_on_a_cluster, words):
    df = spark.range(-1_500, 1_500).selectExpr(
        "nullif(id, 0) AS doc_id", "id AS payload"
    )
    unmatched_df = bloom_anti_join(
        df, df.filter("payload % 3 = 0").select("doc_id"), words
    )
    assert collect_sorted_tuples(unmatched_df) == sort_rows(
        (n or None, n) for n in range(-1_500, 1_500) if n % 3 or not n
    )
