"""DuckDB SQL for the monitoring reports on status events, requests and task chains."""

from partyframe.jobs.catalog import JOBS
from partyframe.monitoring.events import EXPECTED_STAGES
from partyframe.monitoring.requests import STORED_REQUEST_FIELDS


def _json_object_sql(column: str) -> str:
    return f"case when json_type(try_cast({column} as json)) = 'OBJECT' then try_cast({column} as json) end"


# Defines `parsed` (all messages) and `events` (valid messages only).
EVENTS_CTE = rf"""timed as materialized (
    select *, {_json_object_sql("payload")} as object,
        case when regexp_full_match(sent_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{6}})?Z?')
            then try_cast(rtrim(sent_at, 'Z') as timestamp) end as sent
    from status_events
), parsed as materialized (
    select *, case
            when execution_id is null then 'no_execution_id' when status is null then 'no_status'
            when sent is null then 'bad_time' when object is null then 'bad_payload'
        end as problem,
        if(problem is null, sent, null) as event_time, if(problem is null, object, null) as body,
        body ->> 'stage' as stage
    from timed
), events as (
    select * from parsed where problem is null
), latest as (
    select * from events
    qualify row_number() over (
        partition by execution_id
        order by event_time desc, status = 'SUCCESS' desc, status = 'FAILURE' desc, status desc, payload desc
    ) = 1
)"""

SINGLE_CHANNEL_EVENTS_SQL = f"""
with {EVENTS_CTE}
select execution_id, status, coalesce(stage, '') as stage, event_time, any_value(channel) as channel,
    count(*) as copies, min(received_at) as first_received_at
from events
group by 1, 2, 3, 4
having count(distinct channel) = 1
"""

MISSING_STAGES_SQL = f"""
with {EVENTS_CTE}, expected as (select unnest({list(EXPECTED_STAGES)}) as stage, unnest(range(1, 8))::int as stage_no)
select * from (select * from (select distinct execution_id from events where status = 'SUCCESS'), expected)
anti join events using (execution_id, stage)
"""

RETRIES_AND_FAILURES_SQL = f"""
with {EVENTS_CTE}, counts as (
    select task_id, count(distinct execution_id) as executions, count(*) filter (status = 'RETRY') as retries,
        count(*) filter (status = 'FAILURE' and stage = 'task_failed') as failed_attempts,
        count(*) filter (status = 'FAILURE' and stage = 'task_failed_final') as final_failures
    from (select distinct task_id, execution_id, status, event_time, stage from events)
    group by task_id
), last_errors as (
    select task_id, event_time as last_error_at,
        body ->> 'error' as last_error, body ->> 'error_type' as last_error_type
    from events
    where status in ('RETRY', 'FAILURE')
    qualify row_number() over (partition by task_id order by event_time desc, payload desc) = 1
)
select * from counts join last_errors using (task_id)
"""

STATUS_MISMATCHES_SQL = f"""
with {EVENTS_CTE}
select execution_id, job_runs.status as stored_status, latest.status as event_status, event_time, case
    when job_runs.status is null then 'unknown_execution'
    when updated_at is null or event_time > updated_at then 'table_behind'
    else 'events_behind'
end as finding
from latest left join job_runs using (execution_id)
where job_runs.status is distinct from latest.status
"""

PHASE_DURATIONS_SQL = f"""
with times as (
    select execution_id, task_type, (metrics ->> 'total_execution_time')::double as total,
        coalesce((metrics ->> 'cluster_init_time')::double, 0) as cluster,
        coalesce((metrics ->> 'device_init_time')::double, 0) as device,
        coalesce((metrics ->> 'algorithm_exec_time')::double, 0) as algorithm
    from (select *, {_json_object_sql("performance_metrics")} as metrics from job_runs)
    where json_type(metrics, 'total_execution_time') in ('DOUBLE', 'BIGINT', 'UBIGINT')
)
select execution_id, task_type, printf('%.2f', total)::double as total_seconds,
    printf('%.2f', nullif(cluster, 0))::double as cluster_seconds,
    printf('%.2f', nullif(device, 0))::double as device_seconds,
    printf('%.2f', nullif(algorithm, 0))::double as algorithm_seconds,
    printf('%.2f', total - cluster - device - algorithm)::double as overhead_seconds,
    if(total > 0, printf('%.1f', 100 * cluster / total)::double, null) as cluster_percent,
    if(total > 0, printf('%.1f', 100 * device / total)::double, null) as device_percent,
    if(total > 0, printf('%.1f', 100 * algorithm / total)::double, null) as algorithm_percent
from times
"""

_REQUESTS_CTE = f"requests as materialized (select execution_id, {_json_object_sql('params')} as request from job_runs)"

REQUEST_VERDICTS_SQL = f"""
with {_REQUESTS_CTE}, facts as (
    select *, request ->> '$.task_config.task_type' as task_type,
        [name for name in {list(STORED_REQUEST_FIELDS)} if not list_contains(json_keys(request), name)][1] as lacking
    from requests
)
select execution_id, case
    when request is null then 'unreadable'
    when lacking is not null then 'missing_field'
    when coalesce(task_type, '') = '' then 'no_task_type'
    when task_type not in {tuple(JOBS)} then 'unknown_task_type'
    else 'ok'
end as verdict, lacking as missing_field
from facts
"""

INTERSECTION_REQUEST_VERDICTS_SQL = f"""
with {_REQUESTS_CTE}, facts as (
    select execution_id, request -> 'task_config' as config, config ->> 'receiver' as receiver,
        [config -> 'keys', config -> 'input_paths', config -> 'output_paths'] as fields,
        [list_sort(json_keys(field)) for field in fields] as parties
    from requests
    where (request ->> '$.task_config.task_type') = 'psi'
)
select execution_id, case
    when not list_has_all(json_keys(config), ['keys', 'input_paths', 'output_paths']) then 'missing_field'
    when len([1 for field in fields if json_type(field) = 'OBJECT']) < 3 then 'not_object'
    when len([1 for names in parties if len(names) = 0]) > 0 then 'empty'
    when parties[1] <> parties[2] or parties[1] <> parties[3] then 'party_mismatch'
    when receiver <> '' and not list_contains(parties[1], receiver) then 'bad_receiver'
    when len([1 for entry in json_extract(fields[1], '$.*') if json_array_length(entry) > 0]) < len(parties[1])
        then 'bad_keys'
    when len([1 for entry in json_extract(fields[2], '$.*') if entry::varchar like '"_%"']) < len(parties[1])
        then 'bad_path'
    else 'ok'
end as verdict, if(verdict = 'ok', len(parties[1]), null)::int as party_count
from facts
"""

CHAIN_SUMMARY_SQL = """
select count(*) as total_chains, count(*) filter (status = 'RUNNING') as running_chains,
    avg((status = 'SUCCESS')::int) as success_rate,
    avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 as avg_execution_seconds
from task_chains
"""

CHAIN_SIZES_SQL = """
select total_tasks, count(*) as chains, count(*) / sum(count(*)) over () as chain_share
from (
    select count(execution_id) as total_tasks from task_chains left join chain_tasks using (chain_id) group by chain_id
)
group by total_tasks
"""

FAILURE_REASONS_SQL = f"""
select coalesce(error ->> 'type', 'unknown') as error_type, coalesce(error ->> 'message', 'unknown') as error_message,
    count(*) as failed_tasks, count(distinct chain_id) as chains
from (select chain_id, {_json_object_sql("error_json")} as error from chain_tasks where status = 'FAILURE')
group by 1, 2
"""

# `upstream` is the transitive closure: it pairs each task with all of its direct and indirect dependencies.
_GRAPH_CTE = """recursive tasks as (
    select distinct chain_id, subtask_id from chain_tasks
), edges as materialized (
    select distinct *
    from (select chain_id, subtask_id, unnest(depends_on) as need from chain_tasks)
    where need is not null
), upstream as (
    select * from edges
    union
    select upstream.chain_id, upstream.subtask_id, edges.need
    from upstream join edges on (edges.chain_id, edges.subtask_id) = (upstream.chain_id, upstream.need)
), unknown_needs as (
    select * from upstream anti join tasks on (tasks.chain_id, tasks.subtask_id) = (upstream.chain_id, need)
), on_cycles as (
    select chain_id, need from upstream where subtask_id = need
)"""

CHAIN_VERDICTS_SQL = f"""
with {_GRAPH_CTE}
select chain_id, case
    when count(execution_id) = 0 then 'empty'
    when chain_id in (select chain_id from unknown_needs) then 'unknown_dependency'
    when chain_id in (select chain_id from on_cycles) then 'cycle'
    else 'ok'
end as verdict, case
    when bool_or(execution_mode = 'parallel') and bool_or(is_callback) then 'complex'
    when bool_or(is_callback) then 'chord'
    when bool_or(execution_mode = 'parallel') then 'parallel'
    else 'sequential'
end as chain_type
from task_chains left join chain_tasks using (chain_id)
group by chain_id
"""

DEPENDENCY_STATES_SQL = f"""
with {_GRAPH_CTE}
select edges.chain_id, need as from_task_id, edges.subtask_id as to_task_id, case
    when count(status) = 0 then 'unknown'
    when count(*) filter (status = 'FAILURE') > 0 then 'failed'
    when count(*) filter (status <> 'SUCCESS') > 0 then 'open'
    else 'met'
end as state
from edges left join chain_tasks on (chain_tasks.chain_id, chain_tasks.subtask_id) = (edges.chain_id, need)
group by 1, 2, 3
"""

TASK_LEVELS_SQL = f"""
with {_GRAPH_CTE}, stuck as (
    select chain_id, subtask_id from unknown_needs
    union
    select chain_id, subtask_id from upstream semi join on_cycles using (chain_id, need)
), depths as (
    select chain_id, subtask_id, 0 as depth from tasks anti join edges using (chain_id, subtask_id)
    union
    select sound.chain_id, sound.subtask_id, depth + 1
    from depths join (select * from edges anti join stuck using (chain_id, subtask_id)) sound
        on (sound.chain_id, sound.need) = (depths.chain_id, depths.subtask_id)
)
select *, nullif(count(task_level) over (partition by chain_id, task_level), 0) as level_width
from (
    select chain_id, subtask_id, max(depth) as task_level
    from tasks left join depths using (chain_id, subtask_id)
    group by chain_id, subtask_id
)
"""

PENDING_READINESS_SQL = """
with recursive needs as (
    select * from (select execution_id, chain_id, unnest(depends_on) as need from chain_tasks) where need is not null
), parents as materialized (
    select needs.execution_id, parent.execution_id as parent_id, parent.status
    from needs left join chain_tasks parent on (parent.chain_id, parent.subtask_id) = (needs.chain_id, need)
), ancestors as (
    select * from parents
    union
    select ancestors.execution_id, parents.parent_id, parents.status
    from ancestors join parents on parents.execution_id = ancestors.parent_id
), failures as (
    select execution_id, count(*) as failed from ancestors where status = 'FAILURE' group by execution_id
)
select execution_id, chain_id, subtask_id, case
    when failed > 0 then 'blocked'
    when execution_id in (select execution_id from parents where status is distinct from 'SUCCESS') then 'waiting'
    else 'ready'
end as readiness, coalesce(failed, 0) as failed_ancestors
from chain_tasks left join failures using (execution_id)
where status = 'PENDING'
"""
