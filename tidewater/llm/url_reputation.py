"""URL filters by an empirical-Bayes reputation of hosts.

The share of poor pages of a host is estimated by shrinking its labelled pages
towards its registered domain, that towards its public suffix, and that towards
the whole web. How strongly a level shrinks is learned from how much its members
differ (a beta-binomial's moments). A host is blocked if even the lower bound of
its estimate is above the limit, so a few bad pages alone never block one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.storage import Tables, broadcast_below

#: Addresses that are settled beforehand: host with the path's beginning, and the verdict. The longest that fits counts.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}
#: Public suffixes of two labels, under which the registered domain has three.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")
#: A host is blocked if its share of poor pages is above this with 95 % certainty.
MOST_POOR, CERTAIN = 0.5, 1.645


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)://(.*)", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it, and whose path begins ``path``; else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        found.append(F.when(fits, rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def reputations(outcomes: DataFrame) -> DataFrame:
    """host, pages, share (estimated share of poor pages) and least (its lower bound), from rows (host, poor 0, 1 or NULL).

    A host without a known outcome has the share of its domain, or of what stands above that, and no surer bound.
    """
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    two = last(2).isin(*TWO_LABEL_SUFFIXES)
    # One row a host; stored, as every level reads it again.
    counts = outcomes.groupBy("host").agg(F.count("poor").alias("n0"), F.coalesce(F.sum("poor"), F.lit(0)).alias("k0"))
    hosts = Tables(outcomes.sparkSession, "reputation").store(counts, "hosts").select(
        "*", F.when(two, last(3)).otherwise(last(2)).alias("domain"), F.when(two, last(2)).otherwise(last(1)).alias("suffix"))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n0").alias("n1"), F.sum("k0").alias("k1"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n1").alias("n2"), F.sum("k1").alias("k2"))
    n, k = suffixes.agg(F.sum("n2"), F.sum("k2")).first()
    share = ((k or 0) + 1) / ((n or 0) + 2)
    found = suffixes.select("*", F.lit(share).alias("share3"), F.lit(share * (1 - share) / ((n or 0) + 3)).alias("spread3"))
    for level, below in ((2, domains), (1, hosts), (0, None)):
        n, k, above = F.col(f"n{level}"), F.col(f"k{level}"), F.col(f"share{level + 1}")
        # NULL where no member has more than one outcome, as nothing then tells members apart.
        excess = F.try_divide(F.sum(n * F.pow(k / n - above, 2) / (above * (1 - above)) - 1), F.sum(n - 1))
        alike = found.where(n > 0).agg(excess).first()[0] or 0.0
        alike = min(max(alike, 1e-3), 0.99)
        strength = (1 - alike) / alike
        share, weight = (k + strength * above) / (n + strength), strength / (n + strength)
        # The variance of the estimate, with that of the level above as far as it takes part.
        found = found.withColumn(f"share{level}", share).withColumn(
            f"spread{level}", share * (1 - share) / (n + strength + 1) + weight**2 * F.col(f"spread{level + 1}"))
        if below is not None:
            keys = ["suffix"] if level == 2 else ["domain", "suffix"]
            found = below.join(found.select(*keys, f"share{level}", f"spread{level}"), keys)
    return found.select("host", F.col("n0").alias("pages"), F.col("share0").alias("share"),
                        (F.col("share0") - CERTAIN * F.sqrt("spread0")).alias("least"))


def judged_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, verdict and poor_share of every page.

    ``pages`` has page_id and url, ``labels`` doc_id and quality, where the last
    number in a page's path names its document; other columns are ignored. A url
    that is NULL, empty or without ``://`` has an empty host and path, and is
    allowed. A host without any labelled page is judged by its domain. Repeated
    rows are judged alike; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    number = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^0-9]*$', 1) as bigint)")
    poor = labels.where("doc_id is not null").groupBy("doc_id").agg((1 - F.min("quality")).alias("poor"))
    outcomes = (split.where("host != ''").select("host", number.alias("doc_id")).join(poor, "doc_id")
                .where("poor is not null"))
    # Every host counts, also one without outcomes.
    hosts = split.where("host != ''").select("host", F.lit(None).cast("int").alias("poor"))
    known = reputations(outcomes.select("host", "poor").unionByName(hosts))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    return split.join(broadcast_below(known, 500_000), "host", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(ruled, F.when(F.col("least") > MOST_POOR, "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("poor_share"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address, the rule that settles it, and the verdict."""
    return judged_urls(spark.read.parquet(f"{root}/pages.parquet"), spark.read.parquet(f"{root}/labels.parquet"), RULES)
