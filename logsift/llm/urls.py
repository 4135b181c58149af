"""URL filtering: explicit rules first, then trust and distrust spread over the links between hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import ascii_lower
from logsift.session import checkpointed, stored

ALLOW, BLOCK = "allow", "block"
_LEAST_SCORE = 1e-300
_LINK = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; null if none does.

    A rule is a host and the start of a path, such as ``example.org/private/``.
    It fits its host and every subdomain. The rules become one expression, so
    this is for lists of up to some hundreds.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Number of links from each host to each other host: ``source``, ``target``, ``links``."""
    links = pages.select(host_of(F.col(url_col)).alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), 1)).alias("link"))
    links = links.select("source", host_of(F.col("link")).alias("target")).where("source <> '' and target <> '' and source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, caution: float = 3.0) -> DataFrame:
    """Personalised PageRank of trust along links, and of distrust against them.

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, weights of any scale.
    Trust flows from a host to those it links to; distrust flows from a host to
    those that link to it. Returns ``host``, ``trust`` and ``distrust``, each
    adding up to one at most, for every host that has any. It ends once scores
    change by less than ``tolerance`` in all, no new host is reached and no host
    changes sides, that is, whether it has over ``caution`` times as much distrust as trust.
    """
    ways = links.select(F.lit(ALLOW).alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "links").union(
        links.select(F.lit(BLOCK), "target", "source", "links")
    )
    # Tables of one row a host are written before a join, which can then spread a busy host's rows over tasks.
    given = stored(ways.groupBy("kind", "giver").agg(F.sum("links").alias("all_links")), "host-link-counts")
    ways = checkpointed(ways.join(given, ["kind", "giver"]).select("kind", "giver", "taker", (F.col("links") / F.col("all_links")).alias("share")))
    start = seeds.select(F.lit(ALLOW).alias("kind"), "host", F.col("trusted").alias("weight")).union(seeds.select(F.lit(BLOCK), "host", "blocked")).where("weight > 0")
    totals = start.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = checkpointed(start.join(totals, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("score")))
    base = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    scores = start
    while True:
        moved = scores.withColumnRenamed("host", "giver").join(ways, ["kind", "giver"]).select("kind", F.col("taker").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        # A host that is reached keeps a score, even where the product is too small for a number.
        after = checkpointed(base.union(moved).groupBy("kind", "host").agg(F.greatest(F.sum("score"), F.lit(_LEAST_SCORE)).alias("score")))
        both = after.select("kind", "host", F.col("score").alias("new"), F.lit(0.0).alias("old")).union(scores.select("kind", "host", F.lit(0.0), "score"))
        sides = [F.sum(F.when(F.col("kind") == BLOCK, F.col(name)).otherwise(-caution * F.col(name))) > 0 for name in ("new", "old")]
        by_kind = [F.sum(F.when(F.col("kind") == kind, F.col("new") - F.col("old")).otherwise(0.0)) for kind in (ALLOW, BLOCK)]
        moves = F.abs(by_kind[0]) + F.abs(by_kind[1])
        # A tie may go either way by rounding alone; that is no change of sides.
        turned = (sides[0] != sides[1]) & (moves > 1e-12 * F.sum("new"))
        hosts = both.groupBy("host").agg(moves.alias("change"), turned.alias("turned"), F.sum(F.signum("new") - F.signum("old")).alias("reached"))
        change, unsettled = hosts.agg(F.sum("change"), F.count_if(F.col("turned") | (F.col("reached") > 0))).first()
        scores = after
        if (change or 0.0) < tolerance and not unsettled:
            break
    of_kind = [F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(name) for kind, name in ((ALLOW, "trust"), (BLOCK, "distrust"))]
    return scores.groupBy("host").agg(*of_kind)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", caution: float = 3.0) -> DataFrame:
    """Allow or block every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` maps a rule to ``allow`` or ``block``; the longest that fits decides.
    The hosts of pages decided by a rule are the seeds of :func:`spread_trust`. A
    page without a rule is blocked if its host has more than ``caution`` times as
    much distrust as trust, else allowed; so is a host nobody links to or from.
    A null url, or one without ``://``, has an empty host and path.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    by_rule = F.when(F.col("rule").isin(blocking), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    seeds = judged.where("rule is not null").groupBy("host").agg(F.count_if(by_rule == ALLOW).alias("trusted"), F.count_if(by_rule == BLOCK).alias("blocked"))
    scores = stored(spread_trust(host_links(pages, url_col, html_col), seeds, caution=caution), "host-trust")
    scored = judged.join(scores, "host", "left").withColumns({name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")})
    by_host = F.when(F.col("distrust") > caution * F.col("trust"), BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "trust", "distrust")
