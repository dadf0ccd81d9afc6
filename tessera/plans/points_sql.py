"""Reference SQL (DuckDB dialect) for the point parsing job."""

from __future__ import annotations

_BLANKS = "' ' || chr(13) || chr(10)"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


POINTS_PARSE = f"""
SELECT col1, col2 FROM (
  SELECT len(p) AS n, {_long(f"trim(p[1], {_BLANKS})")} AS col1, {_long(f"trim(p[2], {_BLANKS})")} AS col2
  FROM (SELECT string_split(line, chr(9)) AS p FROM point_lines) AS s) AS x
WHERE n >= 2 AND col1 IS NOT NULL AND col2 IS NOT NULL"""
