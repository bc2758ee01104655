"""DuckDB SQL for scaling, encoding, binning and imputation."""

from partyframe.queries.dataset import MODEL_FEATURES, PROFILE_COLUMNS, USAGE_COLUMNS
from partyframe.queries.dataset_sql import ALIGNED_CTE, render_per_column

_IS_CONSTANT_TEMPLATE = "min({x}) over () = max({x}) over ()"
STANDARD_SCALE_TEMPLATE = f"if({_IS_CONSTANT_TEMPLATE}, {{x}} * 0, ({{x}} - avg({{x}}) over ()) / stddev_pop({{x}}) over ())"
MIN_MAX_SCALE_TEMPLATE = f"if({_IS_CONSTANT_TEMPLATE}, {{x}} * 0, ({{x}} - min({{x}}) over ()) / (max({{x}}) over () - min({{x}}) over ()))"

# For integer values, the bin index is the count of i in 1..4 where i * (max - min) < 5 * (value - min).
EQUAL_WIDTH_BIN_TEMPLATE = (
    f"(case when {{name}} is null then null when {_IS_CONSTANT_TEMPLATE} then 2"
    " else greatest(5 * ({name} - min({name}) over ()) - 1, 0) // (max({name}) over () - min({name}) over ()) end)::int"
)

STANDARDIZED_PROFILE_SQL = f"""
with {ALIGNED_CTE} select uid, {render_per_column(STANDARD_SCALE_TEMPLATE + " as {name}", PROFILE_COLUMNS)} from aligned
"""

UNIT_DEVIATION_USAGE_SQL = f"""
select c_row, {render_per_column(f"{{x}} / if({_IS_CONSTANT_TEMPLATE}, 1, stddev_pop({{x}}) over ()) as {{name}}", USAGE_COLUMNS)} from party_c
"""

CENTRED_COLUMNS_SQL = f"""
select b_row, {render_per_column("{x} - avg({x}) over () as {name}", ["education_years", "work_years", "spend"])} from party_b
"""

_LENDER_NUMERIC_COLUMNS = [
    "age",
    "income",
    "debt_ratio",
    "overdue_count",
    "fee_rate",
    "old_score",
    *MODEL_FEATURES[:6],
]

STANDARDIZED_LENDER_SQL = f"select a_row, uid, {render_per_column(STANDARD_SCALE_TEMPLATE + ' as {name}', _LENDER_NUMERIC_COLUMNS)}, city from party_a"

RESCALED_PROFILE_SQL = f"with {ALIGNED_CTE} select uid, {render_per_column(MIN_MAX_SCALE_TEMPLATE + ' as {name}', PROFILE_COLUMNS)} from aligned"

RESCALED_USAGE_SQL = f"select c_row, {render_per_column(f'-1 + 2 * {MIN_MAX_SCALE_TEMPLATE} as {{name}}', USAGE_COLUMNS)} from party_c"

_LABEL_ENCODE_TEMPLATE = (
    "dense_rank() over (order by coalesce({name}, 'nan')) - 1 as {name}"
)

CATEGORY_CODES_SQL = f"""
with {ALIGNED_CTE} select uid, {render_per_column(_LABEL_ENCODE_TEMPLATE, ["gender", "city", "education", "occupation"])} from aligned
"""

CLASS_MAPS_SQL = """
select *, row_number() over (partition by column_name order by class_value) - 1 as code,
    count(*) over (partition by column_name) as n_classes
from (
    select 'employer' as column_name, coalesce(employer, 'nan') as class_value from party_b
    union select 'occupation', coalesce(occupation, 'nan') from party_b
    union select 'work_years', coalesce(work_years::varchar, 'nan') from party_b
)
"""


def _build_one_hot_sql(
    table: str, key: str, columns: list[str], drop_condition: str
) -> str:
    unpivot_sql = " union all ".join(
        f"select {key}, {index} as column_no, '{name}' as name, coalesce({name}, 'nan') as value from {table}"
        for index, name in enumerate(columns)
    )
    return f"""
    with {ALIGNED_CTE}, cells as ({unpivot_sql}), categories as (
        select column_no, value as category, count(*) over (partition by column_no) as categories,
            row_number() over (partition by column_no order by value = 'nan', value) as place
        from (select distinct column_no, value from cells)
    )
    select {key},
        coalesce(list((value = category)::double order by column_no, place) filter (not ({drop_condition})), [])
            as indicators,
        coalesce(list(name || '_' || value order by column_no) filter (value = category and not ({drop_condition})), [])
            as hot_columns
    from cells join categories using (column_no)
    group by {key}
    """


ALL_INDICATORS_SQL = _build_one_hot_sql(
    "aligned", "uid", ["gender", "city", "education", "occupation"], "false"
)

INDICATORS_WITHOUT_FIRST_SQL = _build_one_hot_sql(
    "party_b", "b_row", ["education", "occupation", "insured", "market"], "place = 1"
)

SINGLE_BINARY_INDICATORS_SQL = _build_one_hot_sql(
    "party_b",
    "b_row",
    ["insured", "education", "market"],
    "place = 1 and categories = 2",
)

EQUAL_WIDTH_BINS_SQL = f"with {ALIGNED_CTE} select uid, {render_per_column(EQUAL_WIDTH_BIN_TEMPLATE + ' as {name}', PROFILE_COLUMNS)} from aligned"

# Multiply bin edges and values by 5 so that they can be compared as integers.
_QUANTILE_EDGES_TEMPLATE = """{name}_edges as (
    select list_sort(list_distinct([
        sorted[i * (n - 1) // 5 + 1] * (5 - i * (n - 1) % 5)
            + coalesce(sorted[i * (n - 1) // 5 + 2], 0) * (i * (n - 1) % 5)
        for i in range(6)
    ])) as {name}_edges
    from (select list({name} order by {name}) as sorted, count(*) as n from aligned where {name} is not null)
)"""
_QUANTILE_BIN_TEMPLATE = """case when {name} is not null and len({name}_edges) > 1
    then len([edge for edge in {name}_edges[2:] if edge < 5 * {name}])::int end as {name}"""
_BINNED_COLUMNS = ["age", "income", "overdue_count", "work_years"]

QUANTILE_BINS_SQL = f"""
with {ALIGNED_CTE}, {render_per_column(_QUANTILE_EDGES_TEMPLATE, _BINNED_COLUMNS)}
select uid, {render_per_column(_QUANTILE_BIN_TEMPLATE, _BINNED_COLUMNS)} from aligned, {render_per_column("{name}_edges", _BINNED_COLUMNS)}
"""

MEAN_FILLED_SQL = f"""
with {ALIGNED_CTE}
select uid, {render_per_column("coalesce({x}, avg({x}) over ()) as {name}", ["income", "debt_ratio", "old_score", "work_years"])}
from aligned
"""

MEDIAN_FILLED_SQL = f"select c_row, {render_per_column('coalesce({x}, median({x}) over ()) as {name}', USAGE_COLUMNS)} from party_c"

_MODE_FILL_TEMPLATE = """coalesce({name}, (
    select {name} from present where {name} is not null group by {name} order by count(*) desc, {name} limit 1
)) as {name}"""

MODE_FILLED_SQL = f"""
with present as (select * replace ({render_per_column("{x} as {name}", ["debt_ratio", "old_score"])}) from party_a)
select a_row, {render_per_column(_MODE_FILL_TEMPLATE, ["age", "income", "debt_ratio", "old_score", "gender", "city"])} from present
"""

CONSTANT_FILLED_SQL = f"""
select c_row, c_month, coalesce(tariff, 'none') as tariff, coalesce(calls, 0) as calls,
    {render_per_column("coalesce({x}, 0) as {name}", ["amount", "traffic_mb"])}
from party_c
"""

SPARSE_INDICATORS_SQL = """
with cells as (
    select b_row, 0 as column_no, 'employer' as column_name, coalesce(employer, 'nan') as category from party_b
    union all
    select b_row, 1, 'occupation', coalesce(occupation, 'nan') from party_b
), numbered as (
    select *, dense_rank() over (order by column_no, category = 'nan', category) - 1 as number from cells
)
select b_row, (select max(number) + 1 from numbered) as n_indicators,
    list(number order by number) as hot_indices, list(column_name || '_' || category order by number) as hot_columns
from numbered
group by b_row"""
