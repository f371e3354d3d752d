"""Multinomial naive Bayes baseline. The vocabulary is unbounded, so the model is a DataFrame applied with a join."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    length,
    lit,
    log,
)

from msgscan.functions import stats, text
from msgscan.operators.joins import lookup_join
from msgscan.session import materialize


@dataclass(frozen=True)
class TokenOdds:
    """The prior log odds of spam (None unless both classes occur) and per-token log-likelihood ratios (`evidence`)."""

    prior: float | None
    tokens: DataFrame

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "TokenOdds":
        """Fit the model from per-class token counts with Laplace (add-one) smoothing."""
        count_exprs = [
            count_if(col("is_spam") == 1).alias("spam"),
            count_if(col("is_spam") == 0).alias("ham"),
        ]
        tokens_df = examples_df.select(
            "is_spam", explode(text.tokens("message")).alias("token")
        )
        counts_df = materialize(tokens_df.groupBy("token").agg(*count_exprs))
        vocab_size, spam_tokens, ham_tokens = counts_df.agg(
            count("*"), stats.total("spam"), stats.total("ham")
        ).first()
        spam_likelihood = (col("spam") + 1) / (spam_tokens + vocab_size)
        ham_likelihood = (col("ham") + 1) / (ham_tokens + vocab_size)
        spam_rows, ham_rows = examples_df.agg(*count_exprs).first()
        prior = math.log(spam_rows / ham_rows) if spam_rows and ham_rows else None
        return cls(
            prior,
            counts_df.select(
                "token", log(spam_likelihood / ham_likelihood).alias("evidence")
            ),
        )

    def score(self, messages_df: DataFrame) -> DataFrame:
        """Return each message's known token count, log odds and prediction, or no rows if `prior` is None."""
        tokens_df = messages_df.select(
            "message_id", explode_outer(text.tokens("message")).alias("token")
        )
        # Upper bound: a token needs at least two characters and a separator, and a message with none yields one row.
        max_rows = messages_df.agg(
            stats.total(floor(length(text.or_empty("message")) / 3) + 1)
        ).first()[0]
        log_odds = lit(self.prior).cast("double") + stats.total("evidence")
        return (
            lookup_join(tokens_df, self.tokens, "token", "message_id", max_rows)
            .groupBy("message_id")
            .agg(
                count("evidence").cast("int").alias("known_tokens"),
                log_odds.alias("log_odds"),
            )
            .filter(col("log_odds").isNotNull())
            .withColumn("prediction", (col("log_odds") > 0).cast("int"))
        )
