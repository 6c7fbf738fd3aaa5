"""URL verdicts from rules and from trust that flows over links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapyard.llm.storage import stored

#: Share of a host's rank that flows on over its links.
DAMPING = 0.85
#: Share of the seeds' weight that may still be on its way at the end.
TOLERANCE = 1e-3
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """The host of a URL: what stands between the first ``://`` and the next
    ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parents(host: Column) -> Column:
    """A host and all domains above it: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """How often pages of host ``src`` link to host ``dst``.  A link without
    a host stays on the site; a subdomain's count toward the nearest domain
    above it that has pages too."""
    targets = F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]*)"""), F.lit(1))
    hosts = F.transform(targets, lambda link: url_host(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link)))
    links = pages.select(url_host(F.col(url_col)).alias("src"), F.explode_outer(hosts).alias("dst"))
    counted = stored(links.where("src != ''").groupBy("src", F.coalesce("dst", F.lit("")).alias("dst")).agg(F.count("*").alias("n")), "host-links")
    sites = counted.select("src").distinct()
    above = sites.select(F.col("src").alias("sub"), F.explode(F.slice(parents(F.col("src")), 2, F.size(F.split("src", r"\.")))).alias("dst"))
    above = above.join(sites.select(F.col("src").alias("dst")), "dst").groupBy("sub").agg(F.max_by("dst", F.length("dst")).alias("home"))
    inner = counted.join(above, counted.src == above["sub"], "left").select(
        "src", F.when(F.col("dst") == "", F.coalesce("home", "src")).otherwise(F.col("dst")).alias("dst"), "n"
    )
    return inner.groupBy("src", "dst").agg(F.sum("n").alias("n"))


def propagated(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of every ``host`` for several ``kind`` of seeds
    at once, in the unit of the seeds' ``weight``.  ``links`` has ``kind``,
    ``src``, ``dst`` and ``n``; ``seeds`` has ``kind``, ``host`` and
    ``weight``.

    In each round what reached a host in the round before flows on over its
    links, divided by their number, and is added to the ranks on its way.
    Most links of a host lead to itself; what they keep there is a geometric
    series and added at once.  Rounds end when no more than ``tolerance`` of
    all weight can still arrive, however long the chains of links are.  What
    is sent to a host is summed in parts before it moves, so a host with very
    many links is no single task.
    """
    own = F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0))
    out = stored(links.groupBy("kind", "src").agg(F.sum("n").alias("all"), (1 / (1 - damping * own / F.sum("n"))).alias("visits")), "link-counts")
    visits = out.select("kind", F.col("src").alias("host"), "visits")
    again = F.coalesce("visits", F.lit(1.0))
    sent = links.where("src != dst").join(out.drop("visits"), ["kind", "src"]).withColumnRenamed("dst", "host").join(visits, ["kind", "host"], "left")
    shares = stored(sent.select("kind", "src", F.col("host").alias("dst"), (damping * F.col("n") / F.col("all") * again).alias("share")), "link-shares")
    first = (1 - damping) * F.col("weight").cast("double") * again
    rank = stored(seeds.join(visits, ["kind", "host"], "left").select("kind", "host", "weight", first.alias("rank"), first.alias("flow")), "seeds")
    left, whole = rank.agg(F.coalesce(F.sum("flow"), F.lit(0.0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    rank = rank.drop("weight")
    while left * damping / (1 - damping) > tolerance * whole:
        for _ in range(4):
            flow = (F.col("flow") * F.col("share")).alias("flow")
            sent = rank.where("flow > 0").select("kind", F.col("host").alias("src"), "flow").join(shares, ["kind", "src"]).select("kind", F.col("dst").alias("host"), flow)
            both = sent.select("kind", "host", F.col("flow").alias("rank"), "flow").union(rank.withColumn("flow", F.lit(0.0)))
            rank = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("flow").alias("flow"))
        rank = rank.checkpoint()
        left = rank.agg(F.sum("flow")).first()[0]
    return rank.drop("flow")


def page_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules`` of every host that a rule fits, each rule with
    its length, its path and its verdict.  ``rules`` has ``host``, ``path``
    and ``verdict``."""
    above = pages.select("host").distinct().select("host", F.explode(parents(F.col("host"))).alias("domain"))
    kept = rules.select(F.col("host").alias("domain"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rule = F.struct((F.length("domain") + F.length("path")).alias("length"), (F.col("verdict") == BLOCK).alias("block"), "domain", "path")
    return above.join(kept, "domain").groupBy("host").agg(F.collect_set(rule).alias("rules"))


def url_verdicts(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 0.25
) -> DataFrame:
    """Allow or block every page: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and the host's ``trust`` and ``distrust``.

    The longest rule decides that fits the host, as itself or a domain above
    it, and the beginning of the path; of two as long, the blocking one.
    Elsewhere the link graph decides.  Hosts are seeds of trust by their pages
    that a rule allows and of distrust by those that a rule blocks.  Trust
    flows along links, distrust against them, to the hosts that link to a
    blocked one.  Both count pages: a host is blocked if its distrust exceeds
    its trust by more than ``threshold`` times its pages; a host that neither
    reaches is allowed.

    URLs that are null or have no ``://`` have an empty host and path, fit no
    rule and are allowed; null pages have no links; repeated pages are judged
    alike; no rules allow all; no pages give no rows.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    fitting = stored(page_rules(parsed, rules), "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r.path)))
    ruled = parsed.join(fitting, "host", "left").withColumn("best", best).drop("rules")
    weights = ruled.where("best is not null").groupBy(F.col("best.block").alias("kind"), "host").agg(F.count("*").alias("weight"))
    sizes = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    links = host_links(pages, url_col, html_col)
    both = links.select(F.lit(False).alias("kind"), "src", "dst", "n").union(links.select(F.lit(True), F.col("dst"), F.col("src"), "n"))
    rank = propagated(both, weights)
    trust = rank.groupBy("host").agg(F.sum(F.when(~F.col("kind"), F.col("rank"))).alias("trust"), F.sum(F.when(F.col("kind"), F.col("rank"))).alias("distrust"))
    hosts = stored(sizes.join(trust, "host", "left").na.fill(0.0, ["trust", "distrust"]), "host-trust")
    judged = ruled.join(hosts, "host")
    block = F.coalesce(F.col("best.block"), F.col("distrust") - F.col("trust") > threshold * F.col("pages"))
    return judged.select(
        "page_id", "host", "path", F.concat("best.domain", "best.path").alias("rule"), F.when(block, BLOCK).otherwise(ALLOW).alias("verdict"), "trust", "distrust"
    )
