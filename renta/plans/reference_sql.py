"""DuckDB statements of what the jobs compute, used to test them.

Each job with a statement has ``sql/<job>.sql`` holding its final SELECT; it
reads named steps from ``sql/load_steps.sql`` (the load of all incoming files)
and ``sql/warehouse_steps.sql`` (a rebuild from ``wh_declarations`` and
``wh_errors``).  The input tables are DuckDB views named after the source
tables: return_files, return_lines, stored_returns, stored_errors, load_log and
column_rules.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_LOAD = "load"
_AFTER_LOAD = "after_load"
_STORE = "store"

# Which steps each job's statement builds on.
JOB_INPUTS = {
    "profile_files": _LOAD,
    "line_outcomes": _LOAD,
    "load_all_files": _LOAD,
    "validate_lines": _LOAD,
    "link_errors": _LOAD,
    "reconcile_load_counts": _LOAD,
    "quarantine_rejected_lines": _LOAD,
    "new_declarations": _LOAD,
    "status_counts": _LOAD,
    "error_frequency": _LOAD,
    "duplicate_keys": _LOAD,
    "reload_file": _LOAD,
    "withdraw_file": _LOAD,
    "revalidate_store": _STORE,
    "error_trend_by_year": _LOAD,
    "filer_flow_by_year": _LOAD,
    "declaration_versions": _LOAD,
    "tax_by_income_decile": _AFTER_LOAD,
    "reconcile_amounts": _AFTER_LOAD,
    "reports_by_load": _AFTER_LOAD,
    "list_years": _AFTER_LOAD,
    "fact_count": _AFTER_LOAD,
    "fact_sample": _AFTER_LOAD,
    "totals_by_year": _AFTER_LOAD,
    "quality_by_year": _AFTER_LOAD,
    "avg_tax_by_quality": _AFTER_LOAD,
    "top_losses": _AFTER_LOAD,
    "profit_sharing_by_year": _AFTER_LOAD,
    "dim_time": _STORE,
    "dim_taxpayer": _STORE,
    "declaration_quality": _STORE,
    "rebuild_warehouse": _STORE,
    "build_fact_unmapped_other": _STORE,
    "dropped_from_fact": _STORE,
    "unresolved_audit": _STORE,
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def reference_sql(job: str) -> str:
    """The full DuckDB statement for ``job``."""
    inputs = JOB_INPUTS[job]
    steps = []
    if inputs in (_LOAD, _AFTER_LOAD):
        steps.append(_read("load_steps"))
    if inputs == _AFTER_LOAD:
        steps.append("wh_declarations AS (SELECT * FROM store_declarations),\nwh_errors AS (SELECT * FROM store_errors)")
    if inputs == _STORE:
        steps.append("wh_declarations AS (SELECT * FROM stored_returns),\nwh_errors AS (SELECT * FROM stored_errors)")
    if inputs in (_AFTER_LOAD, _STORE):
        steps.append(_read("warehouse_steps"))
    return "WITH " + ",\n".join(steps) + "\n" + _read(job)


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in JOB_INPUTS}
