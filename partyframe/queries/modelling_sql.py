"""DuckDB SQL for gradient descent, scoring with saved models, and the model registry."""

from collections.abc import Sequence

from partyframe.queries.dataset import MODEL_FEATURES
from partyframe.queries.dataset_sql import (
    ALIGNED_CTE,
    render_per_column,
    finite_or_null,
)

LINEAR_SIGMOID_EXPR = "least(greatest(0.5 + z / 4, 0), 1)"


def gradient_descent_ctes(
    features: Sequence[str],
    num_steps: int,
    learning_rate: float,
    prediction_expr: str,
    penalty_expr: str,
) -> str:
    """Build CTEs `step0` to `stepN` (`bias`, `w_<feature>`) and `scored` from a `training` table with label `y`."""
    score_expr = f"bias + {render_per_column('w_{name} * {name}', features, ' + ')}"
    weight_updates = render_per_column(
        f"w_{{name}} - {learning_rate} * (avg(e * {{name}}) + {penalty_expr}) as w_{{name}}",
        features,
    )
    ctes = [
        f"step0 as (select 0::double as bias, {render_per_column('0::double as w_{name}', features)})"
    ]
    ctes += [f"""step{step + 1} as materialized (
            select bias - {learning_rate} * avg(e) as bias, {weight_updates}, count(*) as n_rows
            from (select *, {score_expr} as z, {prediction_expr} - y as e from training, step{step})
            group by bias, {render_per_column("w_{name}", features)}
        )""" for step in range(num_steps)]
    return ", ".join(
        [
            *ctes,
            f"scored as (select *, {score_expr} as z from training, step{num_steps})",
        ]
    )


def _build_weights_sql(
    label: str, label_filter: str, prediction_expr: str, penalty_expr: str
) -> str:
    return f"""
    with {ALIGNED_CTE}, training as materialized (
        select {", ".join(MODEL_FEATURES)}, {label} as y
        from aligned
        where {label_filter} and {render_per_column("isfinite({name})", MODEL_FEATURES, " and ")}
    ), {gradient_descent_ctes(MODEL_FEATURES, 5, 0.3, prediction_expr, penalty_expr)}
    select unnest({[*MODEL_FEATURES, "bias"]}) as feature,
        unnest([{render_per_column("w_{name}", MODEL_FEATURES)}, bias]) as weight, n_rows
    from step5
    """


LOGISTIC_WEIGHTS_SQL = _build_weights_sql(
    "label", "label in (0, 1)", LINEAR_SIGMOID_EXPR, "0.1 * w_{name}"
)

L1_WEIGHTS_SQL = _build_weights_sql(
    "label", "label in (0, 1)", LINEAR_SIGMOID_EXPR, "0.1 * sign(w_{name})"
)

LINEAR_WEIGHTS_SQL = _build_weights_sql(
    "spend", "isfinite(spend)", "z", "0.1 * w_{name}"
)

# Defines `scores`: the raw score z for each matched entity and each valid model in the registry.
SCORES_CTE = f"""recursive {ALIGNED_CTE}, cells as materialized (
    select uid, feature, {finite_or_null("cell")} as value
    from (select uid, try_cast(columns(* exclude (uid)) as double) from aligned)
    unpivot include nulls (cell for feature in (columns(* exclude (uid))))
), terms as (
    select model_id, bias, unnest(features) as feature, unnest(weights) as weight
    from saved_models
    where model_type = 'sgd'
), nodes as materialized (
    select model_id, bias, unnest(nodes, recursive := true) from saved_models where model_type = 'boost'
), walk as (
    select uid, nodes.* from aligned, nodes where node = 1
    union all
    select walk.uid, nodes.*
    from (select *, 2 * node + if(value <= threshold, 0, 1) as child from walk join cells using (uid, feature)) walk
    join nodes on (nodes.model_id, nodes.tree, nodes.node) = (walk.model_id, walk.tree, child)
), scores as materialized (
    select model_id, uid, case when count(value) = count(*) then bias + sum(weight * value order by feature) end as z
    from terms join cells using (feature)
    group by model_id, uid, bias
    union all
    select model_id, uid, list_reduce(list_prepend(bias, list(leaf_value order by tree)), lambda a, b: a + b)
    from walk
    where feature is null
    group by model_id, uid, bias
)"""

LOGISTIC_PREDICTIONS_SQL = f"""
with {SCORES_CTE}
select uid, if(z is null, null, {LINEAR_SIGMOID_EXPR}) as probability, (probability >= 0.5)::int as prediction
from scores
where model_id = 'lr_main'
"""

TREE_PREDICTIONS_SQL = f"""
with {SCORES_CTE}
select uid, 1 / (1 + exp(-z)) as probability, (probability >= 0.5)::int as prediction
from scores
where model_id = 'gbt_main'
"""

SIGMOID_VARIANTS_SQL = f"""
with {SCORES_CTE}
select uid, z,
    if(z is null, null, {LINEAR_SIGMOID_EXPR}) as p_t1,
    if(z is null, null, least(greatest(0.5 + z / 4 - z ** 3 / 48, 0), 1)) as p_t3,
    if(z is null, null, least(greatest(0.5 + z / 4 - z ** 3 / 48 + z ** 5 / 480, 0), 1)) as p_t5,
    1 / (1 + exp(-z)) as p_real
from scores
where model_id = 'lr_cubic'
"""

PREDICTED_SPEND_SQL = f"""
with {SCORES_CTE}
select uid, max(z) filter (model_id = 'lr_spend') as linear_value, max(z) filter (model_id = 'gbt_spend') as tree_value
from scores
group by uid
"""

LOADED_WEIGHT_MODELS_SQL = """
with judged as (
    select *, case
        when model_type <> 'sgd' then 'wrong_type'
        when len(features) > 0 and len(features) = all (
            select unnest([len(weights), list_count(weights), list_count(features)])
        ) then 'ok'
        else 'incomplete'
    end as verdict
    from saved_models
), loaded as (
    select model_id, objective, if(sig_type in ('t1', 't3', 't5', 'real'), sig_type, 't1') as sig_type,
        label_party, bias, features, weights
    from judged
    where verdict = 'ok'
)
select * from (select model_id, verdict from judged) left join loaded using (model_id)
"""

LOADED_TREE_NODES_SQL = """
with nodes as (
    select model_id, unnest(nodes, recursive := true), objective, bias as base_score, num_trees
    from saved_models
    where model_type = 'boost'
)
select * exclude (num_trees)
from nodes
where model_id in (
    select model_id
    from nodes
    group by model_id, num_trees
    having count(distinct (tree, node)) filter (tree is not null and node is not null) = count(*)
        and count(*) filter (node = 1 and tree between 0 and num_trees - 1) >= num_trees
)
"""
