"""URL filtering by rules, and by trust that spreads over the links between hosts.

A rule names a host (with its subdomains) and the start of a path; the longest that fits decides.
Other pages are judged by host.  Trust starts at hosts whose pages rules allow and follows links
(personalised PageRank).  Distrust starts at hosts whose pages rules block and follows links
backwards, to the hosts that point there.  A host whose distrust exceeds its trust by more than a
threshold is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.work import stored
from tidepool.session import broadcast_if_small, new_work_dir

DAMPING = 0.85
# No host's score can be further than this from its limit.
TOLERANCE = 0.001
MOST_DISTRUST = 0.25
MOST_HOSTS = 100_000
_AFTER_SCHEME = r"(?s)^.*?://(.*)$"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``; else empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return _ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host and start of path, such as ``example.org/en/``) that fits, else null."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def host_links(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """``(source, target, links)`` for absolute links between different hosts, counted before the shuffle."""
    found = F.regexp_extract_all(F.col(html_col), F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z]+:)?//([^/?#"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col(host_col).alias("source"), F.explode(found).alias("target"))
    links = links.select("source", _ascii_lower(F.col("target")).alias("target")).where("source <> target and source <> ''")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``(host, score)`` once scores that follow ``links(source, target, links)`` settle.

    These are PageRank values in units of the seeds' own, so a seed without links keeps its score.
    Scores only rise, and all hosts together gain less in each step, which bounds what is still to come.
    """
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    shares = stored(links.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share")), folder, "shares")
    scores = seeds
    if shares.isEmpty():
        return scores
    turn, rest = 0, 1.0
    while rest > TOLERANCE:
        passed = shares.join(scores, shares.source == scores.host).select(F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score"))
        parts = seeds.unionByName(passed).withColumn("before", F.lit(0.0))
        parts = parts.unionByName(scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before")))
        both = stored(parts.groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), folder, f"scores-{turn}")
        gained = both.agg(F.sum(F.col("score") - F.col("before"))).first()[0] or 0.0
        scores, turn, rest = both.select("host", "score"), turn + 1, gained * DAMPING / (1 - DAMPING)
    return scores


def judge_urls(pages: DataFrame, id_col: str, url_col: str, html_col: str, allow: list[str], block: list[str]) -> DataFrame:
    """``(id, host, path, rule, verdict, trust, distrust)`` for each page; other columns are left out.

    ``verdict`` is ``allow`` or ``block``.  A null URL or one without ``://`` has an empty host and
    path; as no link leads there, it is allowed.  The rules are few and become one expression.
    """
    folder = new_work_dir(pages.sparkSession, "url_trust")
    host, path = host_and_path(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).cast("string").alias("html"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    allowed, blocked = (F.coalesce(F.col("rule").isin(*some), F.lit(False)) if some else F.lit(False) for some in (allow, block))

    share = lambda some: F.avg(some.cast("double"))
    seeds = stored(rows.where("host <> ''").groupBy("host").agg(share(allowed).alias("trust"), share(blocked).alias("distrust")), folder, "seeds")
    links = stored(host_links(rows, "host", "html"), folder, "links")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread(seeds.select("host", F.col("trust").alias("score")), links, f"{folder}/trust").withColumnRenamed("score", "trust")
    distrust = spread(seeds.select("host", F.col("distrust").alias("score")), back, f"{folder}/distrust").withColumnRenamed("score", "distrust")
    hosts = broadcast_if_small(trust.join(distrust, "host", "full"), MOST_HOSTS)
    judged = rows.select("id", "host", "path", "rule", allowed.alias("allowed"), blocked.alias("blocked")).join(hosts, "host", "left")
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    verdict = F.when(F.col("allowed"), "allow").when(F.col("blocked") | (distrust - trust > MOST_DISTRUST), "block").otherwise("allow")
    return judged.select("id", "host", "path", "rule", verdict.alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
