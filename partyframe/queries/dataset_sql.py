"""DuckDB SQL fragments shared by the other `_sql` modules."""

from __future__ import annotations

from collections.abc import Iterable

ALIGNED_CTE = """aligned as materialized (
    select *
    from (select * from party_a qualify row_number() over (partition by uid order by a_row) = 1) a
    join (select * from party_b qualify row_number() over (partition by uid order by b_row) = 1) b using (uid)
)"""


def finite_or_null(expr: str) -> str:
    """Return SQL that casts `expr` to double, mapping NaN and infinite values to null."""
    return f"(case when isfinite({expr}::double) then {expr}::double end)"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, with `{name}` as its name and `{x}` as its `finite_or_null` expression."""
    return separator.join(
        template.format(name=name, x=finite_or_null(name)) for name in columns
    )


def union(template: str, columns: Iterable[str]) -> str:
    """Render one query per column and combine them with UNION ALL."""
    return render_per_column(f"({template})", columns, "\nunion all\n")
