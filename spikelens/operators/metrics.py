"""Classification metrics computed as Spark aggregates over scored rows.

Everything derives from one confusion-count table, so accuracy, weighted F1
and the matrix cost a single aggregation of the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = (0.0, 1.0, 2.0)


def class_grid(df: DataFrame, classes: Sequence[float] = CLASSES) -> DataFrame:
    """Every (actual, predicted) pair of ``classes``: len(classes)**2 rows."""
    pairs = [
        F.struct(F.lit(float(a)).alias("actual"), F.lit(float(p)).alias("predicted"))
        for a in classes
        for p in classes
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*pairs)))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Observed (actual, predicted, n) pairs only."""
    return scored.groupBy(
        F.col(label).cast("double").alias("actual"),
        F.col(prediction).cast("double").alias("predicted"),
    ).agg(F.count("*").alias("n"))


def confusion_matrix(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[float] = CLASSES,
) -> DataFrame:
    """Full matrix over ``classes``, zeros included: (actual, predicted, n)."""
    grid = class_grid(scored, classes)
    counts = confusion_counts(scored, label, prediction)
    # The grid has a fixed, tiny size, so it is broadcast.
    return (
        counts.join(F.broadcast(grid), ["actual", "predicted"], "right")
        .fillna(0, subset=["n"])
        .select("actual", "predicted", F.col("n").cast("bigint").alias("n"))
    )


def summary_metrics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """n, accuracy and weighted F1 from confusion counts (per ``keys`` group).

    weighted F1 = sum_c n_c * 2 tp_c / (n_c + p_c) / sum_c n_c over classes
    with n_c > 0; a class never predicted contributes F1 = 0. Accuracy and F1
    are null when there are no rows.
    """
    by_actual = counts.groupBy(*keys, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("n_c"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_pred = counts.groupBy(*keys, F.col("predicted").alias("cls")).agg(
        F.sum("n").alias("p_c")
    )
    per_class = by_actual.join(by_pred, [*keys, "cls"], "full").fillna(
        0, subset=["n_c", "tp", "p_c"]
    )
    f1_term = F.when(
        F.col("n_c") > 0, F.col("n_c") * F.try_divide(2.0 * F.col("tp"), F.col("n_c") + F.col("p_c"))
    )
    agg = per_class.groupBy(*keys).agg(
        F.sum("n_c").alias("n"),
        F.sum("tp").alias("correct"),
        F.sum(f1_term).alias("f1_sum"),
    )
    return agg.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.col("f1_sum"), F.col("n")).alias("weighted_f1"),
    )


def metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy, weighted_f1; null scores when there are no rows."""
    m = summary_metrics(confusion_counts(scored, label, prediction))
    return m.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "accuracy", "weighted_f1")
