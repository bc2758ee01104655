"""DuckDB SQL for the descriptive statistics."""

from partyframe.queries.dataset import MODEL_FEATURES, PARTIES, PROFILE_COLUMNS
from partyframe.queries.dataset_sql import (
    ALIGNED_CTE,
    render_per_column,
    finite_or_null,
    union,
)

NUMERIC_STATISTICS_SQL = f"""
with {ALIGNED_CTE}, types as (
    select column_name, replace(lower(column_type), 'integer', 'int') as data_type
    from (describe select * exclude (a_row, b_row) from party_a join party_b using (uid))
    where column_type <> 'VARCHAR'
), cells as (
    select column_name, data_type, {finite_or_null("cell")} as x, x - avg(x) over (partition by column_name) as deviation
    from (select try_cast(columns(*) as double) from aligned) unpivot include nulls (cell for column_name in (*))
    join types using (column_name)
)
select column_name, data_type, count(x) as value_count, count(*) - count(x) as missing_count,
    min(x) as min_value, max(x) as max_value, avg(x) as mean, var_samp(x) as variance, stddev_samp(x) as std,
    case when min(x) < max(x) then avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 end as skewness,
    case when min(x) < max(x) then avg(deviation ** 4) / avg(deviation ** 2) ** 2 - 3 end as kurtosis,
    quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median, quantile_cont(x, 0.75) as q3
from cells
group by column_name, data_type
"""

_UNPIVOTED_TEXT_SQL = union(
    """
    select '{name}' as party, column_name, column_type, cell
    from (select columns(*)::varchar from {name}) unpivot include nulls (cell for column_name in (*))
    join (describe {name}) using (column_name)
    """,
    PARTIES,
)

TEXT_STATISTICS_SQL = f"""
select party, column_name, count(cell) as value_count, count(*) - count(cell) as missing_count,
    min(cell) as min_value, max(cell) as max_value
from ({_UNPIVOTED_TEXT_SQL})
where column_type = 'VARCHAR'
group by party, column_name
"""

MISSING_VALUES_SQL = f"""
select party, column_name, count(*) as row_count,
    count(*) filter (cell is null or column_type = 'DOUBLE' and not isfinite(try_cast(cell as double)))
        as missing_count,
    missing_count / row_count as missing_share
from ({_UNPIVOTED_TEXT_SQL})
group by party, column_name
"""

_CORRELATION_COLUMNS = [*PROFILE_COLUMNS, "fee_rate", *MODEL_FEATURES]

CORRELATION_MATRIX_SQL = f"""
with {ALIGNED_CTE}, complete as (
    select uid, {render_per_column("{x} as {name}", _CORRELATION_COLUMNS)} from aligned where {render_per_column("{x} is not null", _CORRELATION_COLUMNS, " and ")}
), cells as (
    select * from complete unpivot (value for name in ({", ".join(_CORRELATION_COLUMNS)}))
)
select x.name as column_x, y.name as column_y,
    case when min(x.value) < max(x.value) and min(y.value) < max(y.value)
        then corr(x.value, y.value) end as correlation,
    count(*) as n_rows
from cells x join cells y using (uid)
group by x.name, y.name
"""
