"""Synthetic messages for testing the classifier when no real data is available."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, pmod, printf, timestamp_seconds, when

from msgscan.functions.times import SECONDS_PER_DAY
from msgscan.operators.sampling import SEED, draw

# Synthetic message templates; %d is a placeholder for a random number.
HAM_TEMPLATES = (
    "주문번호 %d 상품이 오늘 출고되었습니다.",
    "인증코드 %d 를 3분 안에 입력해 주세요.",
    "내일 진료 예약이 확정되었습니다. 접수번호 %d",
    "이번 달 관리비는 %d원입니다.",
    "회의 자료 %d번 파일만 다시 보내 줄래?",
    "맡기신 세탁물(%d)을 찾아가실 수 있습니다.",
)
SPAM_TEMPLATES = (
    "(광고) 오늘만 %d원 할인 쿠폰 증정 http://sale.example/c",
    "무심사 당일 대출 최대 %d만원 상담 000-0000-0000",
    "경품 %d호 당첨! 지금 수령하세요 www.prize.example",
    "수익률 %d퍼센트 비공개 종목 무료 공개 000-0000-0001",
    "미납 과태료 %d원 즉시 확인 http://fine.example/pay",
    "가입만 해도 %d 포인트 지급 www.lucky.example",
)


def generate_sample_messages(
    spark: SparkSession,
    num_rows: int = 100,
    spam_fraction: float = 0.3,
    labelled: bool = True,
    seed: int = SEED,
    start: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Generate `num_rows` messages at random times over 30 days. Exactly `int(num_rows * spam_fraction)` are spam."""
    is_spam = col("id") < int(num_rows * spam_fraction)

    def random_int(upper_bound: int, seed_offset: int):
        return pmod(draw("id", seed + seed_offset), lit(upper_bound))

    def render_template(templates: tuple[str, ...]):
        return printf(
            get(lit(list(templates)), random_int(len(templates), 1).cast("int")),
            random_int(9_000, 2) + 1_000,
        )

    sample_df = spark.range(num_rows).select(
        draw("id", seed).alias("row_id"),
        timestamp_seconds(
            random_int(30 * SECONDS_PER_DAY, 3) + int(start.timestamp())
        ).alias("timestamp"),
        when(is_spam, render_template(SPAM_TEMPLATES))
        .otherwise(render_template(HAM_TEMPLATES))
        .alias("message"),
        is_spam.cast("int").alias("is_spam"),
    )
    return (sample_df if labelled else sample_df.drop("is_spam")).orderBy(
        "timestamp", "row_id"
    )
