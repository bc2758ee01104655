"""DuckDB reference SQL for the workflows with deterministic results."""

from partyframe.queries.dataset import MODEL_FEATURES, PROFILE_COLUMNS
from partyframe.queries.dataset_sql import (
    ALIGNED_CTE,
    render_per_column,
    finite_or_null,
    union,
)
from partyframe.queries.evaluation_sql import CONFUSION_MATRIX_CTE
from partyframe.queries.modelling_sql import (
    LINEAR_SIGMOID_EXPR,
    SCORES_CTE,
    gradient_descent_ctes,
)
from partyframe.queries.preparation_sql import (
    MIN_MAX_SCALE_TEMPLATE,
    STANDARD_SCALE_TEMPLATE,
    EQUAL_WIDTH_BIN_TEMPLATE,
)

MODELLING_SUMMARY_SQL = f"""
with {ALIGNED_CTE}, training as materialized (
    select *
    from (select {render_per_column(STANDARD_SCALE_TEMPLATE + " as {name}", PROFILE_COLUMNS)}, label as y from aligned)
    where y in (0, 1) and {render_per_column("{name} is not null", PROFILE_COLUMNS, " and ")}
), {gradient_descent_ctes(PROFILE_COLUMNS, 3, 0.1, LINEAR_SIGMOID_EXPR, "0.1 * w_{name}")},
usable as (select 1 as model_name, y as label, {LINEAR_SIGMOID_EXPR} as probability from scored), {CONFUSION_MATRIX_CTE}
select (select count(*) from aligned) as aligned_rows, (select count(*) from training) as kept_rows,
    (select bias from step3) as bias, max(auc) as auc, max((tp + tn) / (tp + fp + tn + fn)) as accuracy
from outcomes
"""

PREPARED_FEATURES_SQL = f"""
with {ALIGNED_CTE}, filled as (
    select uid, coalesce(income, median(income::double) over ()) as income,
        coalesce({finite_or_null("debt_ratio")}, avg({finite_or_null("debt_ratio")}) over ()) as debt_ratio,
        coalesce(work_years, 0) as work_years,
        coalesce(occupation, (
            select occupation from aligned where occupation is not null group by all order by count(*) desc, 1 limit 1
        )) as occupation
    from aligned
)
select uid, {render_per_column(STANDARD_SCALE_TEMPLATE, ["income"])} as income, {render_per_column(MIN_MAX_SCALE_TEMPLATE, ["debt_ratio"])} as debt_ratio,
    {render_per_column(EQUAL_WIDTH_BIN_TEMPLATE, ["work_years"])} as work_years,
    if(occupation is null, null, dense_rank() over (order by occupation) - 1) as occupation
from filled
"""

_SPEND_FEATURES = ["age", "income", "f0", "f2", "f7"]

REGRESSION_SUMMARY_SQL = f"""
with {ALIGNED_CTE}, filled as (
    select {render_per_column("coalesce({x}, avg({x}) over ()) as {name}", _SPEND_FEATURES)}, spend
    from aligned
    where isfinite(spend)
), training as materialized (
    select {render_per_column(f"coalesce({STANDARD_SCALE_TEMPLATE}, 0) as {{name}}", _SPEND_FEATURES)}, spend as y from filled
), {gradient_descent_ctes(_SPEND_FEATURES, 10, 0.3, "z", "0")}
select count(*) as n_rows, sqrt(avg((z - y) ** 2)) as rmse, avg(abs(z - y)) as mae,
    case when min(y) < max(y) then 1 - avg((z - y) ** 2) / var_pop(y) end as r2_score
from scored
"""

LAST_QUARTER_PREDICTIONS_SQL = f"""
with {ALIGNED_CTE}, labelled as (
    select uid, label as y, {render_per_column("{x} as {name}", MODEL_FEATURES)},
        coalesce(a_month in ('2025-10', '2025-11', '2025-12'), false) as is_test
    from aligned
    where label in (0, 1)
), training as materialized (
    select * from labelled where not is_test and {render_per_column("{name} is not null", MODEL_FEATURES, " and ")}
), {gradient_descent_ctes(MODEL_FEATURES, 5, 0.3, LINEAR_SIGMOID_EXPR, "0.1 * w_{name}")}
select uid, y as label, if(z is null, null, {LINEAR_SIGMOID_EXPR}) as probability, (probability >= 0.5)::int as prediction
from (select *, bias + {render_per_column("w_{name} * {name}", MODEL_FEATURES, " + ")} as z from labelled, step5 where is_test)
"""

# AUC depends only on the ranking of the scores, so adding 0.5 just moves the decision threshold to z = 0.
MODEL_COMPARISON_SQL = f"""
with {SCORES_CTE}, incomplete as (
    select uid
    from cells
    where value is null
        and feature in (select unnest(features) from saved_models where model_id in ('lr_exact', 'gbt_main'))
), usable as (
    select model_id as model_name, label, z + 0.5 as probability
    from scores join aligned using (uid) anti join incomplete using (uid)
    where model_id in ('lr_exact', 'gbt_main') and label in (0, 1)
), {CONFUSION_MATRIX_CTE}
select model_name as model_id, tp + fp + tn + fn as n_rows, auc, (tp + tn) / n_rows as accuracy from outcomes
"""

_PROFILE = """
    select population, '{name}' as column_name, count({x}) as value_count, count(a_row) - count({x}) as missing_count,
        avg({x}) as mean, stddev_samp({x}) as std, min({x}) as min_value, max({x}) as max_value
    from (values ('all'), ('matched')) populations(population) left join members using (population)
    group by population
"""

POPULATION_PROFILES_SQL = f"""
with members as (
    select 'all' as population, * from party_a
    union all
    select 'matched', * from party_a where uid in (select uid from party_b) and uid in (select id from party_c)
)
{union(_PROFILE, ["age", "income", "debt_ratio", "overdue_count"])}
"""

PREPARED_TEST_ROWS_SQL = f"""
with {ALIGNED_CTE}, entities as materialized (
    select uid, {finite_or_null("income")} as income, {finite_or_null("debt_ratio")} as debt_ratio,
        coalesce(employer, 'nan') as employer, coalesce(a_month in ('2025-10', '2025-11', '2025-12'), false) as is_later
    from aligned
), training as (
    select *, coalesce(income, avg(income) over ()) as filled from entities where not is_later
), figures as (
    select avg(income) as mean, if(min(income) = max(income), 1, stddev_pop(filled)) as deviation,
        min(debt_ratio) as low, coalesce(nullif(max(debt_ratio) - min(debt_ratio), 0), 1) as span
    from training
), classes as (
    select employer, row_number() over (order by employer) - 1 as code from training group by employer
)
select uid, (coalesce(income, mean) - mean) / deviation as income, (debt_ratio - low) / span as debt_ratio,
    code as employer
from entities left join classes using (employer), figures
where is_later"""
