"""Helpers for the expected-result SQL kept beside each query.

Each query module may hold SQL (DuckDB dialect) stating what the
query returns over the raw tables registered as views under their names. The
tests run it and compare. ``render`` fills parameters; the common table
expressions below give the current appointment and patient rows.
"""

from __future__ import annotations

CURRENT_CTES = """
cur_appt AS (
  SELECT * FROM appointments
  QUALIFY row_number() OVER (PARTITION BY AppointmentId ORDER BY Seq DESC) = 1),
cur_pat AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY PatientId ORDER BY UpdatedAt DESC) = 1)
"""


def render(sql: str, **params) -> str:
    """Fill ``{ctes}`` and ``{name}`` placeholders; dates become DATE literals."""
    values = {"ctes": CURRENT_CTES}
    for k, v in params.items():
        if hasattr(v, "isoformat") and not isinstance(v, str):
            values[k] = f"DATE '{v.isoformat()}'" if not hasattr(v, "hour") else f"TIMESTAMPTZ '{v.isoformat()}'"
        elif isinstance(v, str) and k in ("as_of",):
            values[k] = f"DATE '{v}'"
        elif isinstance(v, (list, tuple, set)):
            values[k] = ", ".join(repr(x) if not isinstance(x, str) else "'" + x.replace("'", "''") + "'"
                                  for x in v)
        else:
            values[k] = v
    return sql.format(**values)
