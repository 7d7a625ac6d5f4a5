"""Exact evaluation metrics for a binary classifier with labels 0 and 1."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import ratio, sum_or_zero
from tillwise.plans.ranking import rank_rows, tile

_METRICS = ("precision", "recall", "f1")


def class_counts(label_col: str) -> list[Column]:
    """Return the aggregates `zeros` and `ones`, which count the rows in each class."""
    return [
        F.count_if(F.col(label_col) == i).alias(name)
        for i, name in enumerate(["zeros", "ones"])
    ]


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages.

    Accuracy is reported in the `f1` column of its own row. Division by zero yields 0.
    """
    actual = F.col(label_col)
    predicted = F.col(prediction_col)

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.zeroifnull(ratio(numerator, denominator))

    def build_row(name: str, metrics: list[Column], support: Column) -> Column:
        metric_columns = [
            value.cast("double").alias(key) for key, value in zip(_METRICS, metrics)
        ]
        return F.struct(
            F.lit(name).alias("label"), *metric_columns, support.alias("support")
        )

    def build_class_row(label: int) -> Column:
        true_positives = F.count_if((actual == label) & (predicted == label))
        support = F.count_if(actual == label)
        predicted_count = F.count_if(predicted == label)
        metrics = [
            divide_or_zero(true_positives, predicted_count),
            divide_or_zero(true_positives, support),
            divide_or_zero(2 * true_positives, support + predicted_count),
        ]
        return build_row(str(label), metrics, support)

    class_metrics = df.agg(
        build_class_row(0).alias("zero"),
        build_class_row(1).alias("one"),
        F.count_if(actual == predicted).alias("hits"),
    )
    negative, positive = F.col("zero"), F.col("one")
    total = negative.support + positive.support
    macro = [(negative[name] + positive[name]) / 2 for name in _METRICS]
    weighted = [
        divide_or_zero(
            negative[name] * negative.support + positive[name] * positive.support, total
        )
        for name in _METRICS
    ]
    accuracy = [F.lit(None), F.lit(None), divide_or_zero(F.col("hits"), total)]
    summaries = {"accuracy": accuracy, "macro avg": macro, "weighted avg": weighted}
    summary_rows = [
        build_row(name, metrics, total) for name, metrics in summaries.items()
    ]
    return class_metrics.select(F.inline(F.array(negative, positive, *summary_rows)))


def roc_auc(df: DataFrame, label_col: str, scores: Mapping[str, Column]) -> DataFrame:
    """Return one row with `positives`, `negatives` and the ROC AUC of each named score.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half; it is null if a class is absent. It is computed from the cumulative count of
    negatives at each distinct score, so no cross join or binning is needed.
    """
    unpivoted = df.where(F.col(label_col).isNotNull()).unpivot(
        label_col,
        [score.alias(name) for name, score in scores.items()],
        "name",
        "score",
    )
    score_counts = unpivoted.groupBy("name", "score").agg(*class_counts(label_col))
    ranked = rank_rows(score_counts, ["score"], ["name"], accumulate=["zeros"])
    positives = F.col("ones").cast("decimal(19,0)")

    def sum_for_score(value: Column, name: str) -> Column:
        return sum_or_zero(F.when(F.col("name") == name, value))

    def compute_auc(name: str) -> Column:
        doubled_u_statistic = sum_for_score(
            positives * (2 * F.col("running_zeros") - F.col("zeros")), name
        )
        return ratio(
            doubled_u_statistic,
            sum_for_score(positives * (2 * F.col("total_zeros")), name),
        ).alias(name)

    first_score_name = next(iter(scores))
    return ranked.agg(
        sum_for_score(F.col("ones"), first_score_name).alias("positives"),
        sum_for_score(F.col("zeros"), first_score_name).alias("negatives"),
        *map(compute_auc, scores),
    )


def gains_table(
    df: DataFrame, label_col: str, score_col: str, key_col: str, groups: int = 10
) -> DataFrame:
    """Split rows into equal-sized groups by descending score and compare scores with outcomes.

    Comparing `predicted_rate` with `observed_rate` shows how well the scores are calibrated.
    `captured_share` is the cumulative fraction of all positives in this and earlier groups.
    `key_col` must be unique and breaks ties between equal scores.
    """
    scored = df.select(label_col, score_col, key_col).dropna()
    ranked = rank_rows(scored, [F.desc(score_col), key_col])
    group_stats = ranked.groupBy(tile(groups).alias("risk_group")).agg(
        F.count("*").alias("customers"),
        F.sum(label_col).alias("positives"),
        F.avg(score_col).alias("predicted_rate"),
        F.avg(label_col).alias("observed_rate"),
    )
    # Unpartitioned windows are safe here because there is only one row per group.
    cumulative_positives = F.sum("positives").over(Window.orderBy("risk_group"))
    total_positives = F.sum("positives").over(Window.partitionBy())
    return group_stats.withColumn(
        "captured_share", ratio(cumulative_positives, total_positives)
    )
