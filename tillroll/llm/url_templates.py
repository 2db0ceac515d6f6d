"""Filtering of page addresses by fixed rules and by learned path templates.

Each host has a tree of path segments. Segments that vary from page to page (numbers,
long names) become wildcards, which leaves a few templates such as ``/en/*``. Sibling
branches whose labelled pages are equally good, as far as their number can tell, are
merged. A template is rejected when its labelled pages are mostly bad, after smoothing
towards its host and the whole crawl, so that one bad page condemns nothing.

Everything is a projection, an aggregation or a join of Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.store import store_table

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict): a rule fits its host and every subdomain when the page's path starts with the rule's.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
#: Branches may merge at every position of a path. What lies deeper than this counts as one segment.
DEEPEST = 12
#: Branches are similar when their rates differ by at most this many standard errors.
SIMILAR = 1.96
#: Weight of the prior in labelled pages.
SMOOTHING = 10.0
MIN_PURITY = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VARIABLE = r"(?<=/)(?:[^/]*[0-9][^/]*|[^/]{25,})(?=/|$)"
_COUNTS = ("n", "good")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null when none does."""
    choices = []
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        choices.append(F.when(on_host & path.startswith(rule_path), found))
    return F.coalesce(*choices, F.lit(None))


def path_template(path: Column) -> Column:
    """The path with its variable segments as ``*`` and without a slash at its end."""
    return F.regexp_replace(F.regexp_replace(path, _VARIABLE, "*"), "/+$", "")


def _wildcard_at(template: Column, level: int) -> Column:
    """The template with its segment at ``level`` replaced; unchanged when it is shorter."""
    segment = "/[^/]+" if level < DEEPEST else "/.+"
    return F.regexp_replace(template, f"^((?:/[^/]*){{{level - 1}}}){segment}", "$1/*")


def _merge_branches(templates: DataFrame, level: int) -> DataFrame:
    """Point templates to the wildcard branch at ``level`` where they resemble their siblings."""
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    branches = templates.groupBy("host", "merged").agg(*sums).withColumn("wild", _wildcard_at(F.col("merged"), level))
    siblings = branches.groupBy("host", "wild").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    n, others = F.col("n"), F.col("all_n") - F.col("n")
    rate = F.col("all_good") / F.col("all_n")
    gap = F.abs(F.col("good") / n - (F.col("all_good") - F.col("good")) / others)
    error = F.sqrt(rate * (1 - rate) * (1 / n + 1 / others))
    similar = F.when((n == 0) | (others == 0), F.lit(True)).otherwise(gap <= SIMILAR * error)
    target = branches.join(siblings, ["host", "wild"]).select(
        "host", "merged", F.when(similar, F.col("wild")).otherwise(F.col("merged")).alias("target")
    )
    moved = templates.join(target, ["host", "merged"])
    return moved.select("host", "template", F.col("target").alias("merged"), *_COUNTS)


def template_purity(labelled: DataFrame) -> DataFrame:
    """Per (host, template): the merged template it belongs to and its smoothed share of good pages.

    ``labelled`` has a row per page with ``host``, ``path`` and ``good`` (1, 0, or null when not labelled).
    """
    template = path_template(F.col("path")).alias("template")
    found = F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")
    templates = labelled.groupBy("host", template).agg(*found).withColumn("merged", F.col("template"))
    # Each level reads the templates several times, so they are stored first.
    templates = store_table(labelled.sparkSession, templates, "templates")
    depth = templates.agg(F.max(F.size(F.split("template", "/")) - 1)).first()[0] or 0
    for level in range(min(depth, DEEPEST), 0, -1):
        templates = store_table(labelled.sparkSession, _merge_branches(templates, level), f"templates-{level}")

    def smoothed(good: str, n: str, prior: Column) -> Column:
        return (F.col(good) + SMOOTHING * prior) / (F.col(n) + SMOOTHING)

    total = templates.agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n"))
    total = total.select(F.coalesce((F.col("all_good") + 1) / (F.col("all_n") + 1), F.lit(1.0)).alias("overall"))
    hosts = templates.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    hosts = hosts.join(F.broadcast(total)).select(
        "host", smoothed("host_good", "host_n", F.col("overall")).alias("host_purity")
    )
    merged = templates.groupBy("host", "merged").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    purity = merged.join(hosts, "host").select(
        "host", "merged", smoothed("good", "n", F.col("host_purity")).alias("purity")
    )
    return templates.select("host", "template", "merged").join(purity, ["host", "merged"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: host, path, the rule that fits, the verdict and the page's template.

    ``labels`` has columns ``url`` and ``good`` (1 or 0), any number of rows per address;
    others count as not labelled. A rule decides first. Pages without one are blocked when
    their template is rejected and allowed otherwise, as are pages without an address.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    known = labels.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("good").cast("double").alias("good"))
    everything = parts.select("host", "path", F.lit(None).cast("double").alias("good")).unionByName(known)
    rejected = template_purity(everything).where(F.col("purity") < MIN_PURITY)
    rejected = rejected.select("host", "template", F.lit(True).alias("rejected"))

    found = parts.withColumn("template", path_template(F.col("path")))
    found = found.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return found.join(rejected, ["host", "template"], "left").select(
        id_col,
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"),
        "template",
    )
