"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each query's reference SQL is in ``NAME.sql`` next to its code. The statements favor simplicity
over scalability. They may select from the shared CTEs in ``operators/*.sql`` and apply the
macros below to a column.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_PLACEMENT_COLUMNS_SQL = """coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
    coalesce(group_id, 0) AS group_id"""


def _validated_cast_sql(
    expr: str, pattern: str, data_type: str, extra_condition: str = "true"
) -> str:
    condition = f"regexp_full_match({expr}, '{pattern}') AND {extra_condition}"
    return f"(CASE WHEN {condition} THEN TRY_CAST({expr} AS {data_type}) END)"


# "@" is the placeholder for the macro argument.
SQL_MACROS = {
    "read_id": _validated_cast_sql("trim(@, ' ')", r"[+-]?\d+", "BIGINT"),
    "read_amount": _validated_cast_sql("trim(@, ' ')", r"[+-]?\d+(\.\d+)?", "DOUBLE"),
    "real_day": _validated_cast_sql("@", _DATE_PATTERN, "DATE", "@ >= '0001'"),
    "strict_time": _validated_cast_sql(
        "@",
        rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,3}})?",
        "TIMESTAMP",
        "@ >= '0001'",
    ),
    "loose_time": _validated_cast_sql(
        "@",
        rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.\d{{1,6}})?Z?",
        "TIMESTAMP",
        "@ >= '0001'",
    ),
    "grain": f"job_id, strftime(@, '%Y-%m-%d') AS dates, hour(@)::INT AS hours, {_PLACEMENT_COLUMNS_SQL}",
    "metric_key": f"job_id, @::DATE AS event_date, hour(@)::INT AS event_hour, {_PLACEMENT_COLUMNS_SQL}",
    "measures": """count(*) FILTER (@ = 'click') AS clicks,
        count(*) FILTER (@ = 'conversion') AS conversion,
        count(*) FILTER (@ = 'qualified') AS qualified_application,
        count(*) FILTER (@ = 'unqualified') AS disqualified_application,
        coalesce(sum(bid) FILTER (@ = 'click'), 0)::DOUBLE AS spend_hour,
        coalesce(avg(coalesce(bid, 0)) FILTER (@ = 'click'), 0) AS bid_set""",
}

# In dependency order: each CTE may reference the ones before it.
SHARED_CTES = (
    "valid_events",
    "decoded_messages",
    "message_events",
    "dated_facts",
    "job_companies",
    "load_mark",
)


def get_spec_sql(query: Callable) -> str | None:
    """Return the expanded reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on and expand its macros."""
    ctes: list[str] = []
    for name in reversed(SHARED_CTES):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            body = (Path(__file__).parent / "operators" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern,
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        statement,
    )
