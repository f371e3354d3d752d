"""Check that scoring optimizations leave tokens and probabilities unchanged, using synthetic messages."""

import numpy as np
from pyspark.sql.functions import col

from msgscan.functions import text

WORDS = [
    "win",
    "CAFÉ",
    "cafe",
    "인증",
    "가",
    "가",
    "ㄱㅏ",
    "ㅋㅋ",
    "ＷＩＮ",
    "𝐀",
    "½",
    "İ",
    "が",
    "a@made.up",
    "!",
]


def make_synthetic_examples(spark, count):
    rng = np.random.default_rng(0)
    texts = [
        None,
        *(" ".join(rng.choice(WORDS, rng.integers(6))) for _ in range(count - 1)),
    ]
    rows = [
        (i, message, int(("win" in (message or "")) != (i % 7 == 0)))
        for i, message in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "row_id long, message string, is_spam int"
    ).coalesce(1)


def test_decomposed_folded_text_matches_joined_folded_words(spark):
    normalized_df = make_synthetic_examples(spark, 600).select(
        text.normalize("message").alias("processed")
    )
    decomposed_col = text.decompose(text.folded_text(col("processed")))
    for folded, words in normalized_df.select(
        decomposed_col, text.folded_words("processed")
    ).collect():
        assert folded == " ".join(words)
