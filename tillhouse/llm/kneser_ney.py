"""Per-class interpolated Kneser-Ney trigram models with backoff to shared counts.

Within a class, a trigram backs off to bigram and then unigram continuation counts: the number of
distinct preceding symbols (Kneser and Ney, 1995). The remaining probability mass goes to continuation
counts pooled across all classes, so n-grams that are rare or unseen in one class fall back to a
corpus-wide estimate.

Each n-gram is packed into a long, with `SYMBOL_BITS` bits per symbol and the predicted symbol in the lowest bits.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import compute_offsets

ORDER = 3
SYMBOL_BITS = 20
MAX_SYMBOLS = 2**SYMBOL_BITS - 1
# Beginning-of-sequence padding symbol. Vocabulary IDs start at 1.
START_SYMBOL = 0


class NgramLevel(NamedTuple):
    """Discounted probabilities (`own`) and per-context backoff weights (`left`) for one n-gram order."""

    own: pd.Series
    left: pd.Series


class LanguageModel(NamedTuple):
    """Model for one class: n-gram `levels` from unigrams up, backing off to the `shared` symbol distribution."""

    shared: np.ndarray
    levels: list[NgramLevel]

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probabilities = self.shared[ngrams & _ngram_mask(1)]
        for order, level in enumerate(self.levels, 1):
            suffixes = ngrams & _ngram_mask(order)
            backoff_weights = level.left.reindex(
                suffixes >> SYMBOL_BITS, fill_value=1.0
            ).to_numpy()
            probabilities = (
                level.own.reindex(suffixes, fill_value=0.0).to_numpy()
                + backoff_weights * probabilities
            )
        return np.log(probabilities)


def trigrams(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the packed trigram ending at each position of `symbols`, a concatenation of texts of the given `lengths`."""
    positions = np.arange(len(symbols)) - np.repeat(
        compute_offsets(lengths)[:-1], lengths
    )
    symbols = symbols.astype(np.int64)
    return sum(
        np.where(positions >= lag, np.roll(symbols, lag), START_SYMBOL)
        << SYMBOL_BITS * lag
        for lag in range(ORDER)
    )


def build_ngram_table(counts: DataFrame, discount: float) -> DataFrame:
    """Build one row per `label`, `length` and `gram`, with its `context`, `count` and discounted probability (`own`).

    `counts` holds the materialized `count` for each `label` and trigram (`gram`).
    """
    levels = []
    for order in range(ORDER, 0, -1):
        counts = counts.withColumn("context", F.shiftright("gram", SYMBOL_BITS))
        context_totals = counts.groupBy("label", "context").agg(
            F.sum("count").alias("total")
        )
        levels.append(
            counts.join(context_totals, ["label", "context"]).withColumn(
                "length", F.lit(order)
            )
        )
        counts = counts.groupBy(
            "label", F.col("gram").bitwiseAND(_ngram_mask(order - 1)).alias("gram")
        ).count()
    discounted_probability = (F.col("count") - discount) / F.col("total")
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("own", discounted_probability)
        .drop("total")
    )


def load_models(
    ngram_table: DataFrame, num_classes: int, vocab_size: int
) -> list[LanguageModel]:
    """Collect the output of `build_ngram_table` to the driver as one model per zero-based `label`."""
    ngram_pdf = ngram_table.toArrow().to_pandas()
    unigrams = ngram_pdf[ngram_pdf["length"] == 1]
    shared_counts = 1.0 + np.bincount(
        unigrams["gram"], unigrams["count"], minlength=vocab_size + 1
    )
    shared_counts[START_SYMBOL] = 0

    def build_level(label: int, order: int) -> NgramLevel:
        level_pdf = ngram_pdf[
            (ngram_pdf["label"] == label) & (ngram_pdf["length"] == order)
        ].sort_values("gram")
        return NgramLevel(
            level_pdf.set_index("gram")["own"],
            1 - level_pdf.groupby("context")["own"].sum(),
        )

    return [
        LanguageModel(
            shared_counts / shared_counts.sum(),
            [build_level(label, order) for order in range(1, ORDER + 1)],
        )
        for label in range(num_classes)
    ]


def join_log_probabilities(
    ngrams: DataFrame, ngram_table: DataFrame, num_classes: int, vocab_size: int
) -> DataFrame:
    """Compute `log_probability` per trigram (`gram`) and `label` by joining a materialized `ngram_table` of any size."""
    shared_counts = (
        ngram_table.where("length = 1")
        .groupBy(F.col("gram").alias("tail"))
        .agg(F.sum("count").alias("uses"))
    )
    smoothed_total = vocab_size + (shared_counts.agg(F.sum("uses")).first()[0] or 0)
    scored = ngrams.select(
        "gram", F.col("gram").bitwiseAND(_ngram_mask(1)).alias("tail")
    ).join(shared_counts, "tail", "left")
    probability = (F.expr("1 + coalesce(uses, 0)") / smoothed_total).alias(
        "probability"
    )
    scored = scored.select(
        "gram", F.explode(F.lit(list(range(num_classes)))).alias("label"), probability
    )
    for order in range(1, ORDER + 1):
        level = ngram_table.where(F.col("length") == order)
        context_mass = level.groupBy("label", "context").agg(
            F.sum("own").alias("spent")
        )
        suffix = F.col("gram").bitwiseAND(_ngram_mask(order))
        scored = scored.withColumns(
            {"tail": suffix, "context": F.shiftright(suffix, SYMBOL_BITS)}
        )
        scored = scored.join(
            level.selectExpr("label", "gram AS tail", "own"), ["label", "tail"], "left"
        )
        scored = scored.join(context_mass, ["label", "context"], "left").selectExpr(
            "gram",
            "label",
            "coalesce(own, 0) + (1 - coalesce(spent, 0)) * probability AS probability",
        )
    return scored.select("gram", "label", F.log("probability").alias("log_probability"))


def _ngram_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * order) - 1
