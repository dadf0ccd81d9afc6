"""Reference SQL (DuckDB dialect) for the rating jobs that have an exact answer."""

from __future__ import annotations

_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def _f(i: int) -> str:
    return f"trim(p[{i}], {_BLANKS})"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

PARSED_RATING_LINES = f"""
SELECT line, len(p) AS n, {_long(_f(1))} AS user, {_long(_f(2))} AS item,
       CASE WHEN regexp_full_match({_f(3)}, {_DECIMAL}) AND isfinite(TRY_CAST({_f(3)} AS DOUBLE))
            THEN TRY_CAST({_f(3)} AS DOUBLE) END AS rating,
       {_long(_f(4))} AS ts
FROM (SELECT line, string_split(line, ',') AS p FROM rating_lines) AS s"""

RATINGS_PARSE = f"""
SELECT user, item, rating, ts FROM ({PARSED_RATING_LINES}) AS r
WHERE n >= 3 AND user IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL"""

RATINGS_PER_USER = f"SELECT user, COUNT(*) AS n_ratings FROM ({RATINGS_PARSE}) AS r GROUP BY user"

ITEM_RATING_LISTS = f"""
SELECT item, list(rating ORDER BY rating) AS ratings, COUNT(*) AS n_ratings
FROM ({RATINGS_PARSE}) AS r GROUP BY item"""

LATEST_RATING_PER_PAIR = f"""
SELECT user, item, rating, ts, n_lines FROM (
  SELECT user, item, rating, ts, COUNT(*) OVER (PARTITION BY user, item) AS n_lines,
         row_number() OVER (PARTITION BY user, item ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ({RATINGS_PARSE}) AS r) AS x
WHERE rn = 1"""

ITEM_RATING_STATS = f"""
SELECT item, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating, STDDEV_SAMP(rating) AS stddev_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM ({RATINGS_PARSE}) AS r GROUP BY item"""

MOST_RATED_ITEMS = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item) AS INTEGER) AS rank, item, n_ratings, mean_rating
  FROM (SELECT item, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating FROM ({RATINGS_PARSE}) AS r
        GROUP BY item) AS i) AS ranked
WHERE rank <= 10"""

SIMILAR_ITEMS = f"""
WITH centred AS (
  SELECT user, item, rating - AVG(rating) OVER w AS c, MIN(rating) OVER w < MAX(rating) OVER w AS varied
  FROM ({LATEST_RATING_PER_PAIR}) AS r WINDOW w AS (PARTITION BY item)),
scaled AS (SELECT user, item, c / sqrt(SUM(c * c) OVER (PARTITION BY item)) AS c FROM centred WHERE varied),
pairs AS (
  SELECT a.item, b.item AS similar_item, round(SUM(a.c * b.c), 6) AS similarity, COUNT(*) AS n_common
  FROM scaled AS a JOIN scaled AS b ON a.user = b.user AND a.item <> b.item GROUP BY a.item, b.item)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, similar_item) AS INTEGER) AS rank,
       similar_item, similarity, n_common
FROM pairs WHERE similarity > 0 AND n_common >= 5 QUALIFY rank <= 10"""
