"""Classification and monitoring metrics, all derived from one count table.

Rows are first reduced to counts per (true class, predicted class) with a
partial and final hash aggregate, so the shuffle carries at most one row
per class pair per task. Every metric after that works on the count table,
whose size is bounded by the number of class pairs, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltrace.functions.text import percent_label


def pair_counts(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (),
                n: str = "n") -> DataFrame:
    """Rows per (``by``..., actual, predicted); null classes form groups of their own."""
    return df.groupBy(*by, actual, predicted).agg(F.count(F.lit(1)).alias(n))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def class_scores(pairs: DataFrame, actual: str, predicted: str, n: str = "n",
                 name: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Per class (and ``by``...): support, predicted, tp, precision, recall and f1.

    Each count row contributes once as its true class and once as its
    predicted class, so both margins come from one aggregate, without a
    join. Ratios with a zero denominator are 0.
    """
    is_hit = F.col(actual) == F.col(predicted)
    roles = F.explode(F.array(
        F.struct(F.col(actual).alias("c"), F.col(n).alias("s"), F.lit(0).cast("bigint").alias("p"),
                 F.when(is_hit, F.col(n)).otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col(predicted).alias("c"), F.lit(0).cast("bigint").alias("s"),
                 F.col(n).cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("tp")),
    ))
    per_class = (pairs.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
                 .select(*by, roles.alias("r"))
                 .groupBy(*by, F.col("r.c").alias(name))
                 .agg(F.sum("r.s").alias("support"), F.sum("r.p").alias("predicted"),
                      F.sum("r.tp").alias("tp")))
    zero = F.lit(0.0)
    return per_class.select(
        *by, name, "support", "predicted", "tp",
        F.coalesce(_ratio(F.col("tp"), F.col("predicted")), zero).alias("precision"),
        F.coalesce(_ratio(F.col("tp"), F.col("support")), zero).alias("recall"),
        F.coalesce(_ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")), zero).alias("f1"))


def scores_summary(scores: DataFrame) -> DataFrame:
    """One row: rows (total support), correct, accuracy and support-weighted F1."""
    return scores.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("tp"), F.lit(0)).cast("bigint").alias("correct"),
        _ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
        _ratio(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"))


def weighted_f1(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row over the labelled rows: labelled and support-weighted F1 (null when none)."""
    labelled = df.where(F.col(actual).isNotNull())
    summary = scores_summary(class_scores(pair_counts(labelled, actual, predicted), actual, predicted))
    return summary.select(F.col("rows").alias("labelled"), "weighted_f1")


def accuracy_counts(df: DataFrame, actual: str, predicted: str, n: str | None = None) -> list[Column]:
    """Aggregates events, labelled, correct and accuracy over rows or a count table."""
    weight = F.col(n) if n else F.lit(1)
    labelled = F.col(actual).isNotNull()
    hit = labelled & (F.col(actual) == F.col(predicted))
    events = F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")
    n_labelled = F.coalesce(F.sum(F.when(labelled, weight).otherwise(0)), F.lit(0)).cast("bigint")
    n_correct = F.coalesce(F.sum(F.when(hit, weight).otherwise(0)), F.lit(0)).cast("bigint")
    return [events.alias("events"), n_labelled.alias("labelled"), n_correct.alias("correct"),
            _ratio(n_correct, n_labelled).alias("accuracy")]


def accuracy(df: DataFrame, actual: str, predicted: str, n: str | None = None) -> DataFrame:
    """One row: events, labelled, correct and accuracy (null when nothing is labelled)."""
    return df.agg(*accuracy_counts(df, actual, predicted, n))


def class_distribution(df: DataFrame, predicted: str, n: str | None = None) -> DataFrame:
    """Rows per predicted class, ordered by class; classes never predicted are absent."""
    weight = F.sum(n) if n else F.count(F.lit(1))
    return (df.groupBy(predicted).agg(weight.cast("bigint").alias("n"))
            .orderBy(predicted))


def confusion_matrix(pairs: DataFrame, actual: str, predicted: str, n: str = "n",
                     classes: Sequence[int] | None = None, prefix: str = "") -> DataFrame:
    """Wide matrix: one row per true class, one zero-filled column per predicted class.

    ``pairs`` is a count table with column ``n``, or plain rows (counted).
    Without ``classes`` the columns are the predicted classes seen (their
    list is the only thing collected to the driver).
    """
    labelled = pairs.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    count = F.sum(n) if n in pairs.columns else F.count(F.lit(1))
    if prefix:
        labelled = labelled.withColumn(predicted, F.concat(F.lit(prefix), F.col(predicted).cast("string")))
        classes = [f"{prefix}{c}" for c in classes] if classes is not None else None
    wide = labelled.groupBy(actual).pivot(predicted, classes).agg(count)
    value_cols = [c for c in wide.columns if c != actual]
    return wide.fillna(0, subset=value_cols).orderBy(actual)


def confusion_cells(pairs: DataFrame, actual: str, predicted: str, n: str = "n") -> DataFrame:
    """Every (true, predicted) cell of the matrix with its count, the largest count,
    and whether it reaches half of it (never when the largest is 0).

    The cell grid is the wide matrix turned back into rows, so cells never
    seen together appear with count 0.
    """
    wide = confusion_matrix(pairs, actual, predicted, n)
    value_cols = [c for c in wide.columns if c != actual]
    if not value_cols:
        return (pairs.select(F.col(actual), F.col(predicted), F.lit(0).cast("bigint").alias("n"),
                             F.lit(0).cast("bigint").alias("max_n"), F.lit(False).alias("strong"))
                .limit(0))
    cells = (wide.unpivot([actual], value_cols, "_pred", "n")
             .select(F.col(actual), F.col("_pred").cast("int").alias(predicted),
                     F.col("n").cast("bigint").alias("n")))
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_max = cells.withColumn("max_n", F.max("n").over(everywhere))
    return with_max.withColumn("strong", (F.col("max_n") > 0) & (F.col("n") * 2 >= F.col("max_n")))


def kpi_summary(rows: DataFrame, order_key: Column, actual: str = "classe_real",
                predicted: str = "prediction") -> DataFrame:
    """Headline figures: latest predicted and true class, events, accuracy and its text.

    One aggregate: the latest row is ``max_by`` over the order key, so no
    sort of the data is needed.
    """
    last = F.max_by(F.struct(F.col(predicted).alias("p"), F.col(actual).alias("a")), order_key)
    counts = accuracy_counts(rows, actual, predicted)
    summary = rows.agg(last.alias("_last"), *counts)
    return summary.select(
        F.col("_last.p").alias("last_prediction"),
        F.col("_last.a").alias("last_actual"),
        "events", "accuracy",
        percent_label(F.col("accuracy")).alias("accuracy_text"))
