"""DuckDB SQL for the evaluation queries. AUC is computed from mean ranks (Mann and Whitney 1947)."""

_VALID_SCORES_CTE = "usable as (select * from class_scores where label in (0, 1) and isfinite(probability))"

_CURVE_CTE = """curve as (
    select model_name, probability as threshold,
        (sum(sum(label)) over from_top)::bigint as tp, (sum(sum(1 - label)) over from_top)::bigint as fp,
        tp / nullif(sum(sum(label)) over model, 0) as tpr, fp / nullif(sum(sum(1 - label)) over model, 0) as fpr
    from usable
    group by model_name, probability
    window model as (partition by model_name), from_top as (partition by model_name order by probability desc)
)"""

# Requires a `usable` table or CTE with `model_name`, `label` and `probability` columns.
CONFUSION_MATRIX_CTE = """outcomes as (
    select model_name,
        count(*) filter (label = 1 and probability >= 0.5) as tp,
        count(*) filter (label = 0 and probability >= 0.5) as fp,
        count(*) filter (label = 0 and probability < 0.5) as tn,
        count(*) filter (label = 1 and probability < 0.5) as fn,
        (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) as auc
    from (
        select *, rank() over (partition by model_name order by probability)
            + (count(*) over (partition by model_name, probability) - 1) / 2 as mean_rank
        from usable
    )
    group by model_name
)"""

CLASSIFIER_METRICS_SQL = f"""
with {_VALID_SCORES_CTE}, {_CURVE_CTE}, {CONFUSION_MATRIX_CTE}
select model_name, auc, ks, tp / nullif(tp + fp, 0) as precision, tp / nullif(tp + fn, 0) as recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) as f1_score, (tp + tn) / (tp + fp + tn + fn) as accuracy, tp, fp, tn, fn
from outcomes join (select model_name, max(abs(tpr - fpr)) as ks from curve group by model_name) using (model_name)
"""

ROC_POINTS_SQL = f"with {_VALID_SCORES_CTE}, {_CURVE_CTE} select * from curve"

# Each bucket edge is encoded as the nearest score at or below it plus an interpolation fraction, in tenths.
SCORE_BUCKETS_SQL = f"""
with {_VALID_SCORES_CTE}, sorted as (
    select model_name, list(probability order by probability) as scores, count(*) as n from usable group by model_name
), edges as (
    select distinct model_name, scores[i * (n - 1) // 10 + 1] as base, scores[1] as lowest,
        if(scores[i * (n - 1) // 10 + 2] > base, i * (n - 1) % 10, 0) as tenths
    from sorted, range(11) as steps(i)
), placed as (
    select *, (
        select count(*) from edges
        where edges.model_name = usable.model_name and base < probability and (base > lowest or tenths > 0)
    )::int as bucket
    from usable
)
select model_name, bucket, min(probability) as min_score, max(probability) as max_score,
    count(*) as n_rows, sum(label)::bigint as positives,
    sum(sum(label)) over from_top / nullif(sum(sum(label)) over model, 0) as cum_tpr,
    sum(sum(1 - label)) over from_top / nullif(sum(sum(1 - label)) over model, 0) as cum_fpr,
    abs(cum_tpr - cum_fpr) as ks,
    avg(label) / nullif(sum(sum(label)) over model / sum(count(*)) over model, 0) as lift
from placed
group by model_name, bucket
window model as (partition by model_name), from_top as (partition by model_name order by bucket desc)
"""

METRICS_ACROSS_PARTIES_SQL = f"""
with labels as (
    select uid, label from party_b qualify row_number() over (partition by uid order by b_row) = 1
), usable as (
    select model_name, labels.label, probability
    from class_scores join labels using (uid)
    where labels.label in (0, 1) and isfinite(probability)
), {CONFUSION_MATRIX_CTE}
select model_name, scored_rows, coalesce(tp + fp + tn + fn, 0) as usable_rows,
    coalesce(tp, 0) as tp, coalesce(fp, 0) as fp, coalesce(tn, 0) as tn, coalesce(fn, 0) as fn, auc
from (select model_name, count(*) as scored_rows from class_scores group by model_name)
left join outcomes using (model_name)
"""

REGRESSION_METRICS_SQL = """
select model_name, count(*) as n_rows, avg(e * e) as mse, sqrt(mse) as rmse, avg(abs(e)) as mae,
    avg(abs(e / y)) filter (y <> 0) as mape,
    case when min(y) < max(y) then 1 - mse / var_pop(y) end as r2_score,
    case when min(y) < max(y) then 1 - var_pop(e) / var_pop(y) end as explained_variance
from (
    select model_name, actual_value as y, actual_value - predicted_value as e
    from value_scores
    where isfinite(actual_value) and isfinite(predicted_value)
)
group by model_name
"""
