"""Allow or block URLs: by rules on host and path, and elsewhere by what their path template tells.

Per host, paths form a tree. Its variable segments become wildcards, sibling templates whose blocked
shares don't differ significantly pool their evidence, and a branch without evidence takes that of
siblings with the same make-up below them. A template is rejected once nearly all that is known about
it is blocked.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from videorank.llm.frames import without

DEPTH = 4  # segments that a template tells apart; what follows them is one wildcard
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty for nulls and other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment; may be empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Mapping[str, str], *, url_col: str = "url", branches: int = 20,
               prior: float = 0.5, prior_weight: float = 2.0, reject_from: float = 0.85) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (allow or block).

    ``rules`` maps ``host/path`` to a verdict. A URL under a rule gets its verdict and serves as a
    labelled example of its template. Other URLs are blocked if their template's blocked share,
    smoothed by ``prior_weight`` examples at ``prior``, is ``reject_from`` or more; so nothing is
    blocked without evidence. Evidence taken from similar siblings is smoothed by one example more
    for each page it is to decide, so that a few examples can't condemn a large branch. A segment is variable if it holds a digit, or if its place in the
    tree has over ``branches`` different values. Null URLs and those without ``://`` have an empty
    host and path. Repeated rows stay; columns named like the new ones are replaced.
    """
    urls = without(pages, "host", "path", "rule", "template", "verdict")
    urls = urls.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    urls = urls.withColumn("_shape", _shape(F.col("path")))

    tree = urls.groupBy("host", "_shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rule").alias("labelled"), F.count_if(blocks).alias("blocked"))
    segments = F.split("_shape", "/", -1)
    tree = tree.withColumn("template", F.lit("")).checkpoint()
    for depth in range(1, DEPTH + 1):
        here = F.get(segments, F.lit(depth))
        wide = tree.groupBy("host", "template").agg(F.approx_count_distinct(here).alias("_values"))
        wide = wide.where(F.col("_values") > branches)
        tree = tree.join(wide, ["host", "template"], "left").withColumn(
            "template", F.when(here.isNull(), F.col("template")).otherwise(
                F.concat("template", F.lit("/"), F.when(F.col("_values").isNotNull(), "*").otherwise(here)))).drop("_values").checkpoint()
    templates = tree.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
    templates = _pool_similar(_ask_siblings(templates))
    weight = prior_weight + F.col("undecided")
    purity = (F.col("blocked") + prior * weight) / (F.col("labelled") + weight)
    templates = templates.select("host", "template", (purity >= reject_from).alias("_rejected"))
    judged = tree.select("host", "template", "_shape").join(templates, ["host", "template"])

    verdict = reduce(lambda other, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(other), rules,
                     F.when(F.col("_rejected"), "block").otherwise("allow"))
    return urls.join(judged, ["host", "_shape"], "left").withColumn("verdict", verdict).select(
        *[c for c in urls.columns if c != "_shape"], "template", "verdict")


def _shape(path: Column) -> Column:
    """The first segments of a path, those with a digit as a wildcard that keeps its file ending."""
    short = F.regexp_replace(path, rf"(?s)^((?:/[^/]*){{{DEPTH}}})/.*$", "$1/**")
    return F.regexp_replace(short, r"(?<=/)[^/.]*[0-9][^/.]*(\.[a-z]+)?(?=/|$)", "*$1")


def _ask_siblings(tree: DataFrame) -> DataFrame:
    """``tree`` with ``undecided``: the pages of a branch that took its counts from siblings, else 0.

    From the deepest level up, a branch without labelled pages is compared with its siblings that are
    mostly blocked, taken together, and with those mostly allowed: do its pages spread over the templates
    below it like theirs (chi-squared, two standard deviations)? It takes the counts of those it
    resembles. Branches without anything below them show no likeness. A host has few templates, because
    busy places of its tree are wildcards; so its rows fit one task.
    """
    segments = F.split("template", "/", -1)
    tree = tree.repartition("host").withColumn("undecided", F.lit(0).cast("long"))
    for depth in range(DEPTH - 1, 0, -1):
        parent, branch = Window.partitionBy("host", "_parent"), Window.partitionBy("host", "_parent", "_branch")
        below = Window.partitionBy("host", "_parent", "_below")
        places = tree.withColumns({"_parent": F.array_join(F.slice(segments, 1, depth), "/"), "_branch": F.get(segments, F.lit(depth)),
                                   "_below": F.array_join(F.slice(segments, depth + 2, DEPTH), "/")})
        places = places.withColumns({"_pages": F.sum("pages").over(branch), "_labelled": F.sum("labelled").over(branch),
                                     "_blocked": F.sum("blocked").over(branch), "_kinds": F.count_if(F.col("_below") != "").over(branch)})
        own = F.col("undecided") == 0  # counts taken from siblings are no evidence for others
        sides = {"bad": own & (F.col("_labelled") > 0) & (2 * F.col("_blocked") >= F.col("_labelled")),
                 "good": own & (2 * F.col("_blocked") < F.col("_labelled"))}
        asks = (F.col("_labelled") == 0) & (F.col("_kinds") > 0)
        taken = {"labelled": F.lit(0), "blocked": F.lit(0)}
        for name, side in sides.items():
            share = F.sum(F.when(side, F.col("pages"))).over(below) / F.sum(F.when(side, F.col("pages"))).over(parent)
            places = places.withColumn(f"_{name}", F.coalesce(share, F.lit(0.0)))
            expected = F.col("_pages") * F.col(f"_{name}")
            off = F.when(expected > 0, (F.col("pages") - expected) ** 2 / F.greatest(expected, F.lit(1e-9))).otherwise(float("inf"))
            distance = F.sum(off).over(branch) + F.col("_pages") * (1 - F.sum(f"_{name}").over(branch))
            places = places.withColumn(f"_like_{name}", distance <= F.col("_kinds") + 2 * F.sqrt(2 * F.col("_kinds")))
            for count in taken:
                known = F.coalesce(F.sum(F.when(side, F.col(count))).over(parent), F.lit(0))
                taken[count] = taken[count] + F.when(F.col(f"_like_{name}"), known).otherwise(0)
        places = places.withColumns({f"_taken_{count}": value for count, value in taken.items()})
        asks = asks & (F.col("_taken_labelled") > 0)
        tree = places.select("host", "template", "pages", *[F.when(asks, F.col(f"_taken_{c}")).otherwise(F.col(c)).alias(c) for c in taken],
                             F.when(asks, F.col("_pages")).otherwise(F.col("undecided")).alias("undecided"))
    return tree


def _pool_similar(tree: DataFrame) -> DataFrame:
    """Siblings with examples of their own pool their counts where their blocked shares pass for one share (two standard errors)."""
    own = F.col("undecided") == 0
    parent = Window.partitionBy("host", F.regexp_replace("template", "/[^/]*$", ""))
    labelled, blocked = [F.coalesce(F.sum(F.when(own, F.col(c))).over(parent), F.lit(0)) for c in ("labelled", "blocked")]
    share = (blocked + 1) / (labelled + 2)
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    alike = own & (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= 2 * error)
    tree = tree.withColumn("_alike", alike)
    pooled = {c: F.when(F.col("_alike"), F.sum(F.when(F.col("_alike"), F.col(c))).over(parent)).otherwise(F.col(c))
              for c in ("labelled", "blocked")}
    return tree.withColumns(pooled).drop("_alike")
