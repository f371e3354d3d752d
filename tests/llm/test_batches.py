import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from msgscan.llm import batches

TEXT_BYTES = 100_000


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    batches.use_small_batches(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        f"lpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )

    @arrow_udf("bigint")
    def get_batch_size(column: pa.Array) -> pa.Array:
        return pa.array([len(column)] * len(column))

    mapped_df = texts_df.mapInArrow(
        lambda iterator: (pa.record_batch({"n": [len(batch)]}) for batch in iterator),
        "n bigint",
    )
    assert mapped_df.agg(F.sum("n")).first()[0] == 200
    for sizes_df in (mapped_df, texts_df.select(get_batch_size("text").alias("n"))):
        assert (
            sizes_df.agg(F.max("n")).first()[0] <= batches.SLICE_BYTES // TEXT_BYTES + 1
        )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(batches.BATCH_BYTES_SETTING, "32m")
    batches.use_small_batches(session)
    assert session.conf.get(batches.BATCH_BYTES_SETTING) == "32m"
