"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fitloom import streaming
from fitloom.plans import churn, dating, flowers, intake, wine

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (intake, churn, wine, flowers, dating, streaming)
    for name in module.__all__
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with its default settings, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
