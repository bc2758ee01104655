"""DuckDB SQL for the intersection queries."""

LENDER_MATCHES_SQL = "select * from party_a where uid in (select uid from party_b)"

ENTITY_MONTH_MATCHES_SQL = """
select a_row, uid, a_month, age, income, city
from party_a
where exists (select 1 from party_c where id = uid and c_month = a_month)
"""

CARRIER_MATCHES_SQL = "select * from party_c where id in (select uid from party_b)"

THREE_PARTY_MATCHES_SQL = """
select b_row, uid, education_years, occupation, label
from party_b
where uid in (select uid from party_a) and uid in (select id from party_c)
"""

MATCHES_OF_BOTH_SQL = """
select 'party_a' as party, a_row as row_no, uid as match_key from party_a where uid in (select id from party_c)
union all
select 'party_c', c_row, id from party_c where id in (select uid from party_a)
"""

SORTED_POSITIONS_SQL = """
select *, row_number() over (partition by party order by uid, row_no) as sort_position
from (
    select 'party_a' as party, a_row as row_no, uid from party_a where uid in (select uid from party_b)
    union all
    select 'party_b', b_row, uid from party_b where uid in (select uid from party_a)
)
"""

KEY_QUALITY_SQL = "\nunion all\n".join(f"""
    select '{party}' as party, count(*) as row_count, count(*) - count({key}) as null_keys,
        count(distinct {key}) as distinct_keys, count(distinct {key}) filter (copies > 1) as repeated_keys,
        count({key}) - count(distinct {key}) as surplus_rows, count(*) = count(distinct {key}) as passed
    from (select {key}, count(*) over (partition by {key}) as copies from {party})
    """ for party, key in [("party_a", "uid"), ("party_b", "uid"), ("party_c", "id")])

INTERSECTION_REPORT_SQL = """
select 'party_a' as party, count(*) as original_count, -1::bigint as intersection_count from party_a
union all
select 'party_b', count(*), -1 from party_b
union all
select 'party_c', count(*), count(*) filter (id in (select uid from party_a) and id in (select uid from party_b))
from party_c
"""
