"""Reference SQL (DuckDB dialect) for the mail jobs that have an exact answer."""

from __future__ import annotations

# One or more of space, tab, LF, VT, FF, CR (RE2 reads the escapes).
_SPACES = r"'[ \t\n\x0B\f\r]+'"

MAIL_LOAD = """
SELECT CASE WHEN folder = 'spam' THEN CAST(1.0 AS DOUBLE) WHEN folder = 'non_spam' THEN CAST(0.0 AS DOUBLE) END
         AS label, line
FROM mail_lines"""

MAIL_WORD_COUNTS = f"""
SELECT folder, word, COUNT(*) AS n
FROM (SELECT folder, unnest(regexp_split_to_array(line, {_SPACES})) AS word FROM mail_lines) AS w
WHERE word <> ''
GROUP BY folder, word"""

MAIL_TOP_WORDS = f"""
SELECT folder, rank, word, n FROM (
  SELECT folder, CAST(row_number() OVER (PARTITION BY folder ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM ({MAIL_WORD_COUNTS}) AS c) AS r
WHERE rank <= 20"""
