"""Assemble reference SQL from named steps.

Each query that has reference SQL states it as a plain ``SELECT`` over the
tables (or earlier steps) it reads. :func:`with_steps` prefixes the steps it
depends on as common table expressions, so the result runs on its own in any
SQL engine that has the payload tables as views.
"""

from __future__ import annotations


def with_steps(final: str, *steps: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... final``; steps are listed upstream first.

    A final statement with its own ``WITH`` has its expressions appended after the steps.
    """
    if not steps:
        return final
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in steps)
    body = final.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
