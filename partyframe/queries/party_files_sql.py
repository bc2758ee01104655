"""DuckDB SQL for reading, joining and splitting the parties' files."""

from partyframe.queries.dataset_sql import ALIGNED_CTE

_FIELD_PATTERN = r""""(?:[^"]|"")*"|[^",\r\n]*"""
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_RECORDS_CTE = f"""marked as (
    select *, record_id = min(record_id) over (partition by file_name) as is_header,
        if(is_header and unicode(csv_text) = 65279, csv_text[2:], csv_text) as text
    from csv_records
), split as (
    select record_id, file_name, is_header,
        case when regexp_full_match(text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') then [
            if(field like '"%', replace(field[2:-2], '""', '"'), field)
            for field in regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1)
        ] end as fields
    from marked
), headers as (
    select file_name, fields as names from split where is_header
), records as (
    select record_id, file_name, names,
        case when len(fields) = len(names)
            then [if(f in ('', 'NA', 'NaN', 'null'), null, f) for f in fields] end as cells
    from split join headers using (file_name)
    where not is_header
)"""

TYPED_UPLOADS_SQL = f"""
with {_RECORDS_CTE}, judged as (
    select *, case
        when cells is null then 'shape'
        when not regexp_full_match(cells[list_position(names, 'age')], '{_NUMBER_PATTERN}')
          or not regexp_full_match(cells[list_position(names, 'score')], '{_NUMBER_PATTERN}') then 'number'
    end as problem, if(problem is null, cells, null) as sound
    from records
)
select record_id, file_name, sound[list_position(names, 'uid')] as uid,
    sound[list_position(names, 'age')]::double as age, sound[list_position(names, 'score')]::double as score,
    sound[list_position(names, 'segment')] as segment, sound[list_position(names, 'note')] as note, problem
from judged
"""

UPLOAD_COLUMN_TYPES_SQL = f"""
with {_RECORDS_CTE}, named as (
    select file_name, generate_subscripts(names, 1)::int as column_no, unnest(names) as column_name from headers
)
select file_name, column_no, column_name,
    case
        when count(cells[column_no]) = 0 then 'double'
        when bool_and(regexp_full_match(cells[column_no], '[+-]?[0-9]{{1,18}}')) then 'bigint'
        when bool_and(regexp_full_match(cells[column_no], '{_NUMBER_PATTERN}')) then 'double'
        else 'string'
    end as data_type,
    count(cells[column_no]) as value_count, count(cells) - count(cells[column_no]) as missing_count
from named left join records using (file_name)
group by file_name, column_no, column_name
"""

JOINT_TABLE_SQL = f"with {ALIGNED_CTE} select uid, * exclude (uid) from aligned"

SPLIT_VALUES_SQL = f"with {ALIGNED_CTE} select uid, income, debt_ratio, city, remark, occupation, spend from aligned"
