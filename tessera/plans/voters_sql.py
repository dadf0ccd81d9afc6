"""Reference SQL (DuckDB dialect) for the voter jobs."""

from __future__ import annotations

VOTERS_DEDUP = "SELECT DISTINCT DATE, TITLE, VOTER_NAME FROM voters"

VOTER_YEARLY_COUNTS = """
SELECT TRY_CAST(right(DATE, 4) AS INTEGER) AS year, VOTER_NAME, COUNT(*) AS n_rows,
       COUNT(DISTINCT DATE) AS n_dates
FROM voters WHERE VOTER_NAME IS NOT NULL GROUP BY 1, 2"""

# One white-space character: space, tab, LF, VT, FF or CR.
_ONE_SPACE = r"'[ \t\n\x0B\f\r]'"

# Name parts without the row id, whose values are free.
CLEAN_VOTER_NAMES_WITHOUT_ID = f"""
SELECT DATE, TITLE, VOTER_NAME, t[1] AS first_name, t[len(t)] AS last_name,
       array_to_string(t[1:len(t) - 1], ' ') AS first_and_middle_name
FROM (SELECT *, regexp_split_to_array(VOTER_NAME, {_ONE_SPACE}) AS t FROM voters WHERE VOTER_NAME IS NOT NULL) AS v"""
