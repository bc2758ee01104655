"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from partyframe.queries.dataset_sql import finite_or_null
from partyframe.queries.monitoring_sql import EVENTS_CTE

PARSED_MESSAGES_SQL = f"""
with {EVENTS_CTE}
select execution_id, status, channel, received_at, event_time, stage,
    try_cast(body ->> 'progress' as double) as progress, body ->> 'error_type' as error_type, problem
from parsed
"""

DISTINCT_EVENTS_SQL = f"""
with {EVENTS_CTE}
select execution_id, status, coalesce(stage, '') as stage, event_time, any_value(payload) as payload
from events
group by 1, 2, 3, 4
"""

LATEST_STATUS_SQL = f"""
with {EVENTS_CTE}
select execution_id, status, event_time, stage, try_cast(body ->> 'progress' as double) as progress from latest
"""

STATUS_LOG_SQL = f"""
with {EVENTS_CTE}
select distinct execution_id, status, event_time, payload, case status
    when 'RUNNING' then 'Task started'
    when 'RETRY' then 'Task retrying'
    when 'SUCCESS' then 'Task succeeded, time: ' || coalesce(body ->> 'execution_time', 'N/A')
    when 'FAILURE' then 'Task failed: ' || coalesce(body ->> 'error', 'Unknown error')
    else 'Task status changed: ' || status
end as message
from events
"""

HOURLY_DELIVERY_SQL = f"""
with {EVENTS_CTE}
select date_trunc('hour', received_at) as hour_start, channel, count(*) as messages, count(delay) as valid_messages,
    count(delay) / count(*) as valid_share, count(*) filter (delay >= 1) as slow_messages,
    avg(delay) as mean_delay, max(delay) as max_delay
from (select *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 as delay from parsed)
group by 1, 2
"""

OVERDUE_EXECUTIONS_SQL = f"""
with {EVENTS_CTE}
select execution_id, status as last_status, event_time as last_event_time,
    (epoch_us(clock) - epoch_us(event_time)) / 1e6 as silent_seconds
from latest, (select max(received_at) as clock from status_events)
where status in ('RUNNING', 'RETRY') and silent_seconds > 3900
    and execution_id not in (select execution_id from job_runs where status in ('SUCCESS', 'FAILURE'))
"""

UPDATED_JOBS_SQL = f"""
with {EVENTS_CTE}, results as (
    select * from events where status = 'SUCCESS'
    qualify row_number() over (partition by execution_id order by event_time desc, payload desc) = 1
)
select job.execution_id, coalesce(latest.status, job.status) as status,
    coalesce(latest.event_time, job.updated_at) as updated_at, coalesce(results.payload, result_json) as result_json
from job_runs job
left join latest on latest.execution_id = job.execution_id and coalesce(latest.event_time > job.updated_at, true)
left join results on results.execution_id = job.execution_id and coalesce(results.event_time > job.updated_at, true)
"""

CHAIN_PROGRESS_SQL = f"""
with {EVENTS_CTE}, counts as (
    select chain.chain_id, chain.status as given_status, count(task.execution_id) as total_tasks,
        count(*) filter (coalesce(latest.status, task.status) = 'SUCCESS') as completed_tasks,
        count(*) filter (coalesce(latest.status, task.status) = 'FAILURE') as failed_tasks
    from task_chains chain
    left join chain_tasks task using (chain_id)
    left join latest on latest.execution_id = task.execution_id and event_time > task.updated_at
    group by 1, 2
)
select chain_id, case
        when failed_tasks > 0 then 'FAILURE'
        when total_tasks > 0 and completed_tasks = total_tasks then 'SUCCESS'
        else given_status
    end as status,
    total_tasks, completed_tasks, failed_tasks, if(total_tasks = 0, 0, 100 * completed_tasks / total_tasks) as progress
from counts
"""

STREAMED_MATCHES_SQL = "select c_row, id, c_month, calls from party_c where id in (select uid from party_a)"

STREAMED_PREDICTIONS_SQL = f"""
with completed as (
    select *
    from party_a
    join (select * from party_b qualify row_number() over (partition by uid order by b_row) = 1) using (uid)
), cells as (
    select a_row, uid, feature, {finite_or_null("cell")} as value
    from (select a_row, uid, try_cast(columns(* exclude (a_row, uid)) as double) from completed)
    unpivot include nulls (cell for feature in (columns(* exclude (a_row, uid))))
), terms as (
    select bias, unnest(features) as feature, unnest(weights) as weight from saved_models where model_id = 'lr_exact'
)
select a_row, uid, case when count(value) = count(*) then 1 / (1 + exp(-bias - sum(weight * value))) end as probability,
    (probability >= 0.5)::int as prediction
from terms join cells using (feature)
group by a_row, uid, bias
"""
