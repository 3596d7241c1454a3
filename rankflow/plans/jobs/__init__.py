"""Ready-to-run jobs: each reads the raw tables from a folder and returns a
DataFrame, with the batch's standard run parameters.

Every job has the signature ``job(spark, input_dir)``. The reference SQL
beside a job (``<name>.sql``, DuckDB dialect, over the raw tables registered
as views under their own names) states the same result independently and is
what the tests compare the job against.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib import resources

# The analysis month, its sample day and the headline show title: the
# standard parameters of the daily batch and of its month-end comparison.
MONTH_FIRST_DAY = 20251101
MONTH_LAST_DAY = 20251130
SAMPLE_DAY = 20251115
HEADLINE_TITLE = "Starfall Harbor"


@dataclass(frozen=True)
class RunParameters:
    """Day range, single day and title a job runs with."""

    first_day: int = MONTH_FIRST_DAY
    last_day: int = MONTH_LAST_DAY
    day: int = SAMPLE_DAY
    title: str = HEADLINE_TITLE


DEFAULT_RUN = RunParameters()

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The complete reference SQL of a job, with the statements it builds on inlined.

    A ``.sql`` file holds one SELECT and may name other statements as if
    they were tables; a ``-- needs: a, b`` line lists them. They are
    prepended as common table expressions in dependency order.
    """
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in trail:
            raise ValueError(f"circular reference SQL: {' -> '.join(trail + (n,))}")
        for m in _NEEDS.finditer(_sql_text(n)):
            for dep in (d.strip() for d in m.group(1).split(",")):
                if dep:
                    visit(dep, trail + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    body = _strip(_sql_text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(_sql_text(d))}\n)" for d in deps)
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {ctes}\n{body}"


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
