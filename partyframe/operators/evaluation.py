"""Model evaluation metrics, computed globally or grouped by the `by` columns (e.g. model name).

Classification metrics only use rows with a 0/1 label and a finite score. Any metric with a zero
denominator is null. No group needs to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, try_divide, when

from partyframe.functions.columns import (
    column,
    to_columns,
    quoted,
    require_columns,
    require_numeric,
)
from partyframe.functions.numbers import all_finite, number_sql
from partyframe.functions.sigmoids import DECISION_THRESHOLD
from partyframe.plans.ordering import with_running_sums
from partyframe.plans.sketches import approximate_quantiles
from partyframe.plans.storage import checkpoint_frame

DEFAULT_BUCKETS = 10

# Number of quantiles used to summarize each class, giving a rank error of at most 1/4000 of its rows.
_SUMMARY_POINTS = 2000


@dataclass(frozen=True)
class BinaryEvaluation:
    """Binary classification results, aggregated by score quantile segment into a few rows per group."""

    stretches: DataFrame
    by: Sequence[str]

    def metrics(self) -> DataFrame:
        """Return AUC (ties count as 0.5), KS, threshold-based metrics and the confusion matrix."""
        totals = self.stretches.groupBy(*to_columns(self.by)).agg(
            expr(
                "try_divide(sum(ordered_pairs), double(sum(positives)) * sum(negatives)) as auc"
            ),
            expr("max(ks) as ks"),
            expr("coalesce(sum(true_positives), 0) as tp"),
            expr("coalesce(sum(false_positives), 0) as fp"),
            expr("coalesce(sum(negatives - false_positives), 0) as tn"),
            expr("coalesce(sum(positives - true_positives), 0) as fn"),
        )
        return totals.selectExpr(
            *map(quoted, self.by),
            "auc",
            "ks",
            "try_divide(tp, tp + fp) as precision",
            "try_divide(tp, tp + fn) as recall",
            "try_divide(2 * tp, 2 * tp + fp + fn) as f1_score",
            "try_divide(tp + tn, tp + fp + tn + fn) as accuracy",
            *("tp", "fp", "tn", "fn"),
        )

    def buckets(self) -> DataFrame:
        """Return 0-indexed equal-frequency score buckets with lift and rates accumulated by descending score."""
        group_window = Window.partitionBy(*to_columns(self.by))
        bucket = F.sum("new_edges").over(group_window.orderBy("stretch")) - col(
            "new_edges"
        )
        buckets = (
            self.stretches.withColumn("bucket", bucket.cast("int"))
            .groupBy(*to_columns(self.by), "bucket")
            .agg(
                expr("min(min_score) as min_score"),
                expr("max(max_score) as max_score"),
                expr("sum(positives + negatives) as n_rows"),
                expr("sum(positives) as positives"),
            )
        )

        def cumulative_rate(count: Column) -> Column:
            return try_divide(
                F.sum(count).over(group_window.orderBy(desc("bucket"))),
                F.sum(count).over(group_window),
            )

        n_rows = col("n_rows")
        positives = col("positives")
        rates = buckets.withColumns(
            {
                "cum_tpr": cumulative_rate(positives),
                "cum_fpr": cumulative_rate(n_rows - positives),
            }
        )
        lift = try_divide(
            positives / n_rows,
            F.sum(positives).over(group_window) / F.sum(n_rows).over(group_window),
        )
        return rates.withColumns({"ks": expr("abs(cum_tpr - cum_fpr)"), "lift": lift})


def evaluate_binary(
    frame: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    buckets: int = DEFAULT_BUCKETS,
) -> BinaryEvaluation:
    """Compute exact binary classification results. Scores at or above `threshold` are predicted positive."""
    if isinstance(buckets, bool) or not isinstance(buckets, int) or buckets < 1:
        raise ValueError(
            f"the number of buckets must be a positive whole number, not {buckets!r}"
        )
    scores = _with_quantile_segments(
        _cumulative_score_counts(frame, label_col, score_col, by), buckets
    )
    predicted_positive = col("threshold") >= threshold
    segments = scores.groupBy(*to_columns(by), "stretch").agg(
        expr("sum(new_edges) as new_edges"),
        expr("min(threshold) as min_score"),
        expr("max(threshold) as max_score"),
        expr("sum(positives) as positives"),
        expr("sum(negatives) as negatives"),
        F.sum(when(predicted_positive, col("positives")).otherwise(0)).alias(
            "true_positives"
        ),
        F.sum(when(predicted_positive, col("negatives")).otherwise(0)).alias(
            "false_positives"
        ),
        # Each negative forms a concordant pair with every higher-scoring positive; ties count as 0.5.
        expr("sum(negatives * (tp - positives / 2)) as ordered_pairs"),
        expr("max(abs(tpr - fpr)) as ks"),
    )
    return BinaryEvaluation(checkpoint_frame(segments), list(by))


def roc_points(
    frame: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as `threshold`."""
    return _cumulative_score_counts(frame, label_col, score_col, by).select(
        *to_columns(by), "threshold", "tp", "fp", "tpr", "fpr"
    )


def estimate_auc_and_ks(
    frame: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return exact class counts, plus AUC and KS to about 0.001, in one scan that shuffles only sketches."""
    probabilities = [
        (index + 0.5) / _SUMMARY_POINTS for index in range(_SUMMARY_POINTS)
    ]
    class_quantiles = approximate_quantiles(
        _filter_valid_scores(frame, label_col, score_col, by),
        ["threshold"],
        probabilities,
        [*by, "positive"],
    )
    points = (
        class_quantiles.withColumn("threshold", explode("quantiles"))
        .groupBy(*to_columns(by), "threshold")
        .agg(
            expr("count_if(positive) as up"),
            expr("count_if(not positive) as across"),
            expr("max(if(positive, value_count, 0)) as positives"),
            expr("max(if(positive, 0, value_count)) as negatives"),
        )
    )
    descending_window = Window.partitionBy(*to_columns(by)).orderBy(desc("threshold"))
    curve = points.withColumns(
        {
            "height": F.sum("up").over(descending_window),
            "width": F.sum("across").over(descending_window),
        }
    )
    return curve.groupBy(*to_columns(by)).agg(
        expr("coalesce(max(positives), 0) as positives"),
        expr("coalesce(max(negatives), 0) as negatives"),
        expr(
            "try_divide(sum(across * (height - up / 2)), sum(up) * sum(across)) as auc"
        ),
        expr("try_divide(max(abs(height - width)), least(sum(up), sum(across))) as ks"),
    )


def evaluate_regression(
    frame: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics, R-squared and explained variance over rows with a finite label and prediction.

    `mape` is a fraction and skips zero labels. R-squared and explained variance are null if all labels are equal.
    """
    require_numeric(frame, [label_col, prediction_col])
    require_columns(frame, by)
    label_sql = number_sql(label_col)
    residuals = frame.selectExpr(
        *map(quoted, by),
        f"{label_sql} as _actual",
        f"{label_sql} - {number_sql(prediction_col)} as _error",
    )
    label_variance = "if(min(_actual) < max(_actual), var_pop(_actual), null)"
    return (
        residuals.filter("_error is not null")
        .groupBy(*to_columns(by))
        .agg(
            expr("count(*) as n_rows"),
            expr("avg(_error * _error) as mse"),
            expr("sqrt(avg(_error * _error)) as rmse"),
            expr("avg(abs(_error)) as mae"),
            expr("avg(abs(try_divide(_error, _actual))) as mape"),
            expr(f"1 - try_divide(avg(_error * _error), {label_variance}) as r2_score"),
            expr(
                f"1 - try_divide(var_pop(_error), {label_variance}) as explained_variance"
            ),
        )
    )


def _filter_valid_scores(
    frame: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    require_numeric(frame, [label_col, score_col])
    require_columns(frame, by)
    valid_rows = frame.filter(column(label_col).isin(0, 1) & all_finite([score_col]))
    return valid_rows.selectExpr(
        *map(quoted, by),
        f"{quoted(label_col)} = 1 as positive",
        f"double({quoted(score_col)}) threshold",
    )


def _cumulative_score_counts(
    frame: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Return class counts per group and distinct score, plus cumulative counts at or above that score."""
    counts = (
        _filter_valid_scores(frame, label_col, score_col, by)
        .groupBy(*to_columns(by), "threshold")
        .agg(
            expr("count_if(positive) as positives"),
            expr("count_if(not positive) as negatives"),
        )
    )
    running_counts = with_running_sums(
        counts, by, [desc("threshold")], ["positives", "negatives"]
    )
    return running_counts.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    ).selectExpr(
        "*",
        "try_divide(tp, total_positives) as tpr",
        "try_divide(fp, total_negatives) as fpr",
    )


def _with_quantile_segments(score_counts: DataFrame, buckets: int) -> DataFrame:
    """Assign each score to a quantile segment using only its rank.

    Bucket edge i is at sorted position i * (n - 1) / buckets. The segment index, `stretch`, counts
    the edges before a score's first row, excluding the lowest edge. Duplicate edges caused by ties
    are merged. `new_edges` counts the distinct edges at a score or between it and the next score,
    so a segment's bucket is the sum of `new_edges` over all lower segments.
    """
    # A score's rows span positions `first` to `last`. Positions are scaled by `buckets` to keep them integers.
    ranked = score_counts.selectExpr(
        "*",
        "greatest(total_positives + total_negatives - 1, 1) as spacing",
        f"(total_positives + total_negatives - tp - fp) * {buckets} as first",
        f"first + (positives + negatives - 1) * {buckets} as last",
    )
    # Edges at a score collapse into one, or into the lowest edge. Edges between it and the next score are distinct.
    edges_at_score = "int(first > 0 and last div spacing > (first - 1) div spacing)"
    edges_in_gap = f"(last + {buckets} - 1) div spacing - last div spacing"
    segment_index = "greatest(first - 1, 0) div spacing"
    return ranked.selectExpr(
        "*",
        f"{segment_index} as stretch",
        f"{edges_at_score} + {edges_in_gap} as new_edges",
    )
