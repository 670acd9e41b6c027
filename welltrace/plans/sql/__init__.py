"""SQL statements (DuckDB dialect) of what several jobs return, used to test them.

Each ``<job>.sql`` file is a SELECT over the input tables registered as
views under their own names. Files about the prediction log build on the
shared common table expressions in ``prediction_log_rows.sql`` (log files,
log rows, the newest-50-file window and its rows), which ``statement``
puts in front of them.
"""

from __future__ import annotations

from importlib import resources

_LOG_PRELUDE = "prediction_log_rows"
_USES_LOG = ("log_rows", "window_rows", "log_files", "window_files", "batch_rows", "all_rows", "laid_out")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The complete SQL statement for one job."""
    body = _read(name)
    if not any(cte in body for cte in _USES_LOG):
        return body
    prelude = _read(_LOG_PRELUDE).strip().rstrip(",")
    lines = body.splitlines()
    code = [i for i, line in enumerate(lines) if line.strip() and not line.lstrip().startswith("--")]
    first = code[0] if code else 0
    if lines and lines[first].lstrip().upper().startswith("WITH "):
        lines[first] = lines[first].lstrip()[5:]
        return "WITH " + prelude + ",\n" + "\n".join(lines)
    return "WITH " + prelude + "\n" + body


def names() -> list[str]:
    """Jobs that have an SQL statement."""
    found = []
    for entry in resources.files(__name__).iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and stem != _LOG_PRELUDE:
            found.append(stem)
    return sorted(found)
