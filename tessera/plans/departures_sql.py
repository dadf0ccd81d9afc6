"""Reference SQL (DuckDB dialect) for the departure jobs that have an exact answer."""

from __future__ import annotations

DEPARTURES_PREPARE = """
SELECT mon, dom, dow, carrier, org, depart, duration, delay,
       CAST(round(mile * 1.60934, 0) AS DOUBLE) AS km, CAST(delay >= 15 AS INTEGER) AS label
FROM departures
WHERE mon IS NOT NULL AND dom IS NOT NULL AND dow IS NOT NULL AND carrier IS NOT NULL
  AND org IS NOT NULL AND mile IS NOT NULL AND depart IS NOT NULL AND NOT isnan(depart)
  AND duration IS NOT NULL AND delay IS NOT NULL"""

_BUCKET = """CAST(CASE WHEN depart < 3 THEN 0 WHEN depart < 6 THEN 1 WHEN depart < 9 THEN 2
  WHEN depart < 12 THEN 3 WHEN depart < 15 THEN 4 WHEN depart < 18 THEN 5 WHEN depart < 21 THEN 6
  ELSE 7 END AS DOUBLE)"""

DEPARTURES_FEATURES = f"""
WITH p AS ({DEPARTURES_PREPARE}),
ci AS (SELECT carrier, CAST(row_number() OVER (ORDER BY n DESC, carrier) - 1 AS DOUBLE) AS carrier_idx
       FROM (SELECT carrier, COUNT(*) AS n FROM p GROUP BY carrier) AS c),
oi AS (SELECT org, CAST(row_number() OVER (ORDER BY n DESC, org) - 1 AS DOUBLE) AS org_idx
       FROM (SELECT org, COUNT(*) AS n FROM p GROUP BY org) AS o)
SELECT p.mon, p.dom, p.dow, p.carrier, p.org, p.depart, p.duration, p.km, p.label,
       ci.carrier_idx, oi.org_idx, {_BUCKET} AS depart_bucket
FROM p JOIN ci ON p.carrier = ci.carrier JOIN oi ON p.org = oi.org"""

DEPARTURE_BUCKET_DELAY_RATES = f"""
SELECT {_BUCKET} AS depart_bucket, COUNT(*) AS n, CAST(SUM(label) AS BIGINT) AS n_late,
       CAST(SUM(label) AS DOUBLE) / COUNT(*) AS late_share, AVG(delay) AS avg_delay
FROM ({DEPARTURES_PREPARE}) AS p GROUP BY 1"""

CARRIER_ORIGIN_DELAY_RATES = f"""
SELECT carrier, org, COUNT(*) AS n, CAST(SUM(label) AS BIGINT) AS n_late,
       CAST(SUM(label) AS DOUBLE) / COUNT(*) AS late_share, AVG(delay) AS avg_delay
FROM ({DEPARTURES_PREPARE}) AS p GROUP BY carrier, org"""

DELAY_RULE_REPORT = f"""
WITH p AS (SELECT label, depart / 24.0 AS score, CAST(depart >= 12 AS INTEGER) AS prediction
           FROM ({DEPARTURES_PREPARE}) AS d),
s AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM p GROUP BY score),
c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS neg_below FROM s),
a AS (SELECT SUM(pos * (neg_below + neg / 2.0)) / (SUM(pos) * SUM(neg)) AS auc FROM c),
k AS (SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp FROM p),
m AS (SELECT tn, tp, fn, fp, CAST(tn + tp + fn + fp AS DOUBLE) AS n,
             CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) END AS p1,
             CASE WHEN tn + fn > 0 THEN tn / CAST(tn + fn AS DOUBLE) END AS p0,
             CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) END AS r1,
             CASE WHEN tn + fp > 0 THEN tn / CAST(tn + fp AS DOUBLE) END AS r0 FROM k)
SELECT tn, tp, fn, fp, (tn + tp) / n AS accuracy, p1 AS precision_1, p0 AS precision_0,
       r1 AS recall_1, r0 AS recall_0,
       (tp + fn) / n * COALESCE(p1, 0) + (tn + fp) / n * COALESCE(p0, 0) AS weighted_precision,
       (tp + fn) / n * COALESCE(r1, 0) + (tn + fp) / n * COALESCE(r0, 0) AS weighted_recall,
       (tp + fn) / n * CASE WHEN COALESCE(p1, 0) + COALESCE(r1, 0) > 0
                            THEN 2 * COALESCE(p1, 0) * COALESCE(r1, 0) / (COALESCE(p1, 0) + COALESCE(r1, 0))
                            ELSE 0 END
     + (tn + fp) / n * CASE WHEN COALESCE(p0, 0) + COALESCE(r0, 0) > 0
                            THEN 2 * COALESCE(p0, 0) * COALESCE(r0, 0) / (COALESCE(p0, 0) + COALESCE(r0, 0))
                            ELSE 0 END AS f1,
       (SELECT auc FROM a) AS auc
FROM m"""
