"""URL filter: rules for known sites, and for the rest two character language models.

One model learns the URLs that rules accept, the other those they reject.  Domain labels and
path beginnings that any rule names are left out of all URLs, as they would only teach the
rules again.  Both predict
each character from up to two before it, backing off smoothly from seen to shorter
contexts.  A URL's mean log-likelihood ratio per character is held against a limit
calibrated on accepted URLs that the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import fresh, pages

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-/"
#: The characters above, and one sign for the start and all others.
SIGNS = len(ALPHABET) + 1
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lowered, and path; both empty without a scheme's ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, _, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def unnamed_parts(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """Host and path without domain labels and path beginnings that occur in rules."""
    sites, starts = zip(*(rule.split("/", 1) for rule in rules)) if rules else ((), ())
    labels = [F.lit(label) for label in sorted({label for site in sites for label in site.split(".")})]
    host = F.array_join(F.array_except(F.split(host, r"\."), F.array(*labels)), ".") if labels else host
    for start in sorted({start for start in starts if start}, key=len):
        path = F.when(F.startswith(path, F.lit(f"/{start}")), F.substring(path, F.lit(len(start) + 1), F.length(path))).otherwise(path)
    return host, path


def trigrams(host: Column, path: Column) -> Column:
    """Codes of each character of host and path with the two before it."""
    text = F.concat(host, path)
    signs = F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    padded = F.concat(F.array(F.lit(0), F.lit(0)), signs)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(0), F.length(text) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: (F.get(padded, i) * SIGNS + F.get(padded, i + 1)) * SIGNS + F.get(padded, i + 2))


def likelihood_ratios(grams: DataFrame) -> DataFrame:
    """One row with an array: per trigram code, the log ratio of its rejected to its accepted probability.

    ``grams`` holds ``code`` and ``rejected``.  The table has ``SIGNS`` cubed entries
    whatever the number of URLs.
    """
    counts = grams.groupBy("code").agg(F.count_if(F.col("rejected")).alias("r"), F.count_if(~F.col("rejected")).alias("a"))
    table = grams.sparkSession.range(SIGNS ** 3).select(F.col("id").cast("int").alias("code")).join(counts, "code", "left").fillna(0, ["r", "a"])
    last, middle = F.col("code") % SIGNS, F.floor(F.col("code") / SIGNS) % SIGNS
    table = table.withColumns({"last": last, "middle": middle, "context": F.floor(F.col("code") / SIGNS)})

    def smoothed(n: str) -> Column:
        total = lambda *keys: F.sum(n).over(Window.partitionBy(*keys))
        chance = (total("last") + 1) / (F.sum(n).over(Window.partitionBy(F.lit(0))) + SIGNS)
        chance = (total("middle", "last") + SIGNS * chance) / (total("middle") + SIGNS)
        return (F.col(n) + SIGNS * chance) / (total("context") + SIGNS)

    ratio = F.log(smoothed("r")) - F.log(smoothed("a"))
    return table.select("code", ratio.alias("ratio")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("code", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, false_blocks: float = 0.01) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The score is how far a URL's log-likelihood ratio exceeds both 0 and the one that the share
    ``false_blocks`` of held-out accepted URLs exceed; a fifth of the ruled URLs is held out.
    Where no rule fits, a URL with a score above 0 is blocked.

    A null URL, or one without ``://``, has an empty host and path and is allowed.
    Without accepted URLs to calibrate on, the limit is 0, where both models agree.
    Repeated rows are judged alike; existing columns of these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "score", "verdict")
    host, path = url_parts(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, outcome in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(outcome)).otherwise(verdict)
    known = ruled.filter("rule is not null").select("host", "path", (verdict == "block").alias("rejected"),
                                                    (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_out"))
    codes = trigrams(*unnamed_parts(F.col("host"), F.col("path"), rules))
    ratios = likelihood_ratios(known.filter("not held_out").select(F.explode(codes).alias("code"), "rejected"))
    table = fresh(ruled, "table")

    def scored(df: DataFrame) -> DataFrame:
        total = F.aggregate(codes, F.lit(0.0), lambda sum_, code: sum_ + F.get(F.col(table), code))
        return (df.withColumn(table, ratios.scalar())
                .withColumn("score", F.coalesce(total / F.greatest(F.size(codes), F.lit(1)), F.lit(0.0))).drop(table))

    limit = (scored(known.filter("held_out and not rejected"))
             .agg(F.greatest(F.percentile_approx("score", 1 - false_blocks, 10_000), F.lit(0.0))))
    return (scored(ruled).withColumn("score", F.col("score") - limit.scalar())
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow"))))


def url_verdicts(spark, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(pages(spark, root).select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
