"""Reference SQL of the jobs, one DuckDB statement per file.

Each file states in plain SQL what the job of the same name returns, over
views named after the input tables; tests run it and compare the rows.
Parameters appear as ``{name}`` and are filled from the job's arguments.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str, **params) -> str:
    """The reference SQL of job ``name`` with its parameters filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return text.format(**params) if params else text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


# Operator names served by a job of another name share its statement.
ALIASES = {
    "campaign_filter": "campaign_exposures",
    "panel_year_filter": "scan_daily_device",
    "visit_window_filter": "visit_window_events",
    "save_audience_table": "audience_export",
    "sql_over_views": "audience_sql_views",
}


def default_params() -> dict:
    """The jobs' default parameters, as the statements' placeholders expect them."""
    from footfall import jobs
    return {
        "tag": jobs.DEFAULT_TAG,
        "project_id": jobs.DEFAULT_PROJECT,
        "start": jobs.DEFAULT_START.isoformat(),
        "end": jobs.DEFAULT_END.isoformat(),
        "panel_year": jobs.DEFAULT_PANEL_YEAR,
    }


def job_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the input tables, defaults filled in."""
    params = default_params()
    out = {name: statement(name, **params) for name in available()}
    out.update({alias: out[name] for alias, name in ALIASES.items()})
    return out
