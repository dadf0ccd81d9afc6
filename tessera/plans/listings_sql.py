"""Reference SQL (DuckDB dialect) for the listing jobs that have an exact answer."""

from __future__ import annotations

from tessera.sources.tables import LISTINGS_SCHEMA

_ALL = [f.name for f in LISTINGS_SCHEMA.fields]
_DOUBLES = {f.name for f in LISTINGS_SCHEMA.fields if f.dataType.simpleString() == "double"}
_KEPT = [c for c in _ALL if c not in ("ROW_NO", "UNITNUMBER", "CLASS", "STREETNUMBERNUMERIC")]


def _missing(c: str) -> str:
    if c in _DOUBLES:
        return f"({c} IS NULL OR isnan({c}))"
    return f"{c} IS NULL"


_CLEAN_BASE = f"""
SELECT {', '.join(_KEPT)},
       CASE WHEN SALESCLOSEPRICE > 0 THEN ln(SALESCLOSEPRICE) END AS log_SalesClosePrice
FROM listings
WHERE ASSUMABLEMORTGAGE IS NULL OR ASSUMABLEMORTGAGE NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')"""

CLEAN_LISTINGS = f"""
WITH d AS ({_CLEAN_BASE}),
st AS (SELECT AVG(log_SalesClosePrice) AS m, STDDEV_SAMP(log_SalesClosePrice) AS s FROM d),
b AS (SELECT *, (SELECT m FROM st) AS m, (SELECT s FROM st) AS s FROM d)
SELECT DISTINCT {', '.join(_KEPT)}, log_SalesClosePrice FROM b
WHERE log_SalesClosePrice IS NOT NULL
  AND (s IS NULL OR s = 0 OR isnan(s)
       OR (log_SalesClosePrice > m - 3 * s AND log_SalesClosePrice < m + 3 * s))
  AND NOT ({' OR '.join(_missing(c) for c in _KEPT)})
  AND NOT isnan(log_SalesClosePrice)"""

LISTING_DEDUP_BY_ADDRESS = f"""
SELECT STREETADDRESS, {', '.join(c for c in _ALL if c != 'STREETADDRESS')} FROM (
  SELECT *, row_number() OVER (PARTITION BY STREETADDRESS ORDER BY {', '.join(c for c in _ALL if c != 'STREETADDRESS')}) AS rn
  FROM listings) AS x
WHERE rn = 1"""

LISTING_DROPNA_THRESH = f"""
SELECT * FROM listings
WHERE {' + '.join(f'CAST({_missing(c)} AS INTEGER)' for c in _ALL)} <= 1"""

LISTING_DROPNA_ALL = "SELECT * FROM listings WHERE LISTPRICE IS NOT NULL OR SALESCLOSEPRICE IS NOT NULL"

LISTING_CITY_SUMMARY = f"""
SELECT CITY, COUNT(*) AS n_listings, AVG(SALESCLOSEPRICE) AS avg_price, AVG(LIVINGAREA) AS avg_area,
       AVG(CASE WHEN LIVINGAREA <> 0 THEN CAST(SALESCLOSEPRICE AS DOUBLE) / LIVINGAREA END) AS avg_price_per_sqft
FROM ({CLEAN_LISTINGS}) AS c GROUP BY CITY"""

LISTING_PRICE_PROFILE = """
SELECT 'SALESCLOSEPRICE' AS column_name, COUNT(SALESCLOSEPRICE) AS count,
       AVG(CAST(SALESCLOSEPRICE AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(SALESCLOSEPRICE AS DOUBLE)) AS stddev,
       CAST(MIN(SALESCLOSEPRICE) AS DOUBLE) AS min, CAST(MAX(SALESCLOSEPRICE) AS DOUBLE) AS max
FROM listings"""

LISTING_PRICE_SKEWNESS = """
WITH x AS (SELECT CAST(LISTPRICE AS DOUBLE) AS v FROM listings WHERE LISTPRICE IS NOT NULL),
c AS (SELECT v - (SELECT AVG(v) FROM x) AS e FROM x)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) > 0 AND AVG(e * e) > 0 THEN AVG(e * e * e) / pow(AVG(e * e), 1.5) END AS skewness
FROM c"""

LISTING_SCHEMA_PROFILE = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, COUNT(*) AS n_rows, COUNT({f.name}) AS n_non_null FROM listings"
    for i, f in enumerate(LISTINGS_SCHEMA.fields))

LISTING_LOG_HISTOGRAM = """
WITH v AS (SELECT log10(SALESCLOSEPRICE) AS v FROM listings WHERE SALESCLOSEPRICE > 0),
r AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 20.0 AS w FROM v),
b AS (SELECT CASE WHEN (SELECT hi FROM r) = (SELECT lo FROM r) THEN 1
                  ELSE least(greatest(CAST(floor((v - (SELECT lo FROM r)) / (SELECT w FROM r)) AS INTEGER) + 1, 1), 20)
             END AS bin
      FROM v),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
e AS (SELECT CAST(i AS INTEGER) AS bin,
             (SELECT lo FROM r) + CAST(i - 1 AS DOUBLE) * COALESCE((SELECT w FROM r), 0) AS bin_lo,
             (SELECT lo FROM r) + CAST(i AS DOUBLE) * COALESCE((SELECT w FROM r), 0) AS bin_hi
      FROM range(1, 21) AS t(i))
SELECT e.bin, e.bin_lo, e.bin_hi, COALESCE(c.n, 0) AS n FROM e LEFT JOIN c ON e.bin = c.bin"""

LISTING_PRICE_TREND = """
SELECT COUNT(*) AS n, regr_slope(SALESCLOSEPRICE, LIVINGAREA) AS slope,
       regr_intercept(SALESCLOSEPRICE, LIVINGAREA) AS intercept, regr_r2(SALESCLOSEPRICE, LIVINGAREA) AS r2
FROM listings WHERE LIVINGAREA IS NOT NULL AND SALESCLOSEPRICE IS NOT NULL"""

HOME_RESALE_PAIRS = """
WITH sales AS (
  SELECT DISTINCT STREETADDRESS, ROW_NO, SALESCLOSEPRICE AS price,
         TRY_STRPTIME(regexp_extract(LISTDATE, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([^0-9]|$)', 1), '%m/%d/%Y')::DATE AS date
  FROM listings WHERE SALESCLOSEPRICE > 0)
SELECT a.STREETADDRESS, a.ROW_NO AS first_row_no, b.ROW_NO AS second_row_no, a.date AS first_date, b.date AS second_date,
       a.price AS first_price, b.price AS second_price, (b.date - a.date)::INT AS days_between, b.price / a.price AS price_ratio
FROM sales a JOIN sales b ON a.STREETADDRESS = b.STREETADDRESS AND a.date < b.date"""
