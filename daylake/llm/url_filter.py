"""Judging web addresses by fixed rules and, where no rule applies, by what is known of their path template.

Every host has a tree of path templates. Level by level, the segments below a node become a wildcard if there are many
of them, and those whose labels cannot be told apart are merged into one branch. An address has the labels of its
branch and is rejected if nearly all of them are bad. A branch with few labels leans on those of the same
template on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.storage import keep

ALLOW, BLOCK = "allow", "block"
# Segments of a path that have a level of their own in the tree; all further ones are one wildcard.
LEVELS = 6
# A node with more different segments below it has variable ones.
MOST_BRANCHES = 30
# Standard errors between the shares of bad labels that keep two branches apart.
APART = 2.0
# Weight of what is known elsewhere, in labels.
PRIOR_LABELS = 4.0
LEAST_PURITY = 0.9

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host and path. The host has its ASCII letters in lower case; both are empty for null and without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def matching_rule(host: Column | str, path: Column | str, rules: list[str]) -> Column:
    """The longest rule that fits, or null. ``example.net/en/`` fits paths that start so on the host and its subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + name)) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shape(path: str) -> Column:
    """The path with a wildcard for every number, since numbers are variable wherever they stand."""
    return F.regexp_replace(path, "[0-9]+", "*")


def _branches(tree: DataFrame) -> DataFrame:
    """For each node that keeps its segments, the ``names`` of the branches that they belong to, as a map."""
    node, n = ["host", "branch"], F.col("good") + F.col("bad")
    below = tree.where("segment is not null").groupBy(*node, "segment").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    few = below.groupBy(*node).agg(F.count("*").alias("segments")).where(F.col("segments") <= MOST_BRANCHES).select(*node)
    # Siblings by their share of bad labels, those without labels last. A clear step in the share starts a new group.
    order = Window.partitionBy(*node).orderBy(F.when(n > 0, F.col("bad") / n).asc_nulls_last(), "segment")
    n0, bad0 = F.lag(n).over(order), F.lag("bad").over(order)
    share = (F.col("bad") + bad0) / (n + n0)
    alike = F.when((n > 0) & (n0 > 0), F.abs(F.col("bad") / n - bad0 / n0) <= APART * F.sqrt(share * (1 - share) * (1 / n + 1 / n0)))
    groups = below.join(few, node).withColumn("new", F.when(alike, 0).otherwise(1)).withColumn("group", F.sum("new").over(order))
    groups = groups.groupBy(*node, "group").agg(F.sort_array(F.collect_list("segment")).alias("members"))
    named = F.transform("members", lambda m: F.struct(m, F.array_join("members", "|")))
    return groups.groupBy(*node).agg(F.map_from_entries(F.flatten(F.collect_list(named))).alias("names"))


def path_templates(paths: DataFrame) -> DataFrame:
    """The purity of every path shape, from (``host``, ``path``, ``label``: true for bad, false for good, or null).

    Returns (``host``, ``shape``, ``template``, ``purity``): one row for each shape on a host. Purity is the smoothed share
    of bad labels, from 0 to 1. Repeated rows count each time.
    """
    shapes = paths.groupBy("host", _shape("path").alias("shape")).agg(
        F.count_if(~F.col("label")).alias("good"), F.count_if("label").alias("bad"))
    parts = F.slice(F.split("shape", "/", LEVELS + 2), 2, LEVELS + 1)
    tree = keep(shapes.withColumn("segments", F.transform(parts, lambda s, i: F.when(i == LEVELS, "**").otherwise(s)))
                .withColumns({"template": F.lit(""), "branch": F.lit("")}), "urls")
    for level in range(tree.agg(F.max(F.size("segments"))).first()[0] or 0):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        tree = tree.join(_branches(tree), ["host", "branch"], "left")
        variable, ended = F.col("names").isNull(), F.col("segment").isNull()
        steps = {"template": F.when(variable, "*").otherwise(F.col("segment")),
                 "branch": F.when(variable, "*").otherwise(F.element_at("names", F.col("segment")))}
        tree = keep(tree.select("host", "shape", "good", "bad", "segments", *(
            F.when(ended, F.col(name)).otherwise(F.concat(name, F.lit("/"), step)).alias(name) for name, step in steps.items())), "urls")

    def totals(*by: str) -> DataFrame:
        return tree.groupBy(*by).agg(F.sum("bad").alias("b"), F.sum(F.col("good") + F.col("bad")).alias("n"))

    everywhere = totals("template").select("template", ((F.col("b") + PRIOR_LABELS / 2) / (F.col("n") + PRIOR_LABELS)).alias("prior"))
    purity = (F.col("b") + PRIOR_LABELS * F.col("prior")) / (F.col("n") + PRIOR_LABELS)
    return (tree.join(totals("host", "branch"), ["host", "branch"]).join(everywhere, "template")
            .select("host", "shape", "template", purity.alias("purity")))


def judge_urls(pages: DataFrame, rules: dict[str, str], label: Column | None = None, url: str = "url",
               least_purity: float = LEAST_PURITY) -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` and ``verdict``: allow or block.

    ``rules`` maps host and path prefixes such as ``example.net/en/`` to a verdict; the longest that fits decides. It is
    a short list. Other addresses are blocked if the purity of their path template reaches ``least_purity``. Templates
    learn from the addresses that a rule decides and from ``label``, a boolean column, true for bad rows. An address without
    ``://``, a null one too, has an empty host and path. All rows and columns are kept; those named like the new ones are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.withColumns({"_label": F.lit(None).cast("boolean") if label is None else label, "_url": F.col(url)})
    host, path = split_url("_url")
    pages = pages.select(*kept, "_label", "_url").withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", matching_rule("host", "path", list(rules)))
    ruled = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    pages = pages.withColumn("_ruled", ruled.cast("string")).withColumn("_shape", _shape("path"))
    known = path_templates(pages.select("host", "path", F.coalesce(F.col("_ruled") == BLOCK, "_label").alias("label")))
    known = known.select("host", F.col("shape").alias("_shape"), F.when(F.col("purity") >= least_purity, BLOCK).otherwise(ALLOW).alias("_learned"))
    judged = pages.join(known, ["host", "_shape"]).withColumn("verdict", F.coalesce("_ruled", "_learned"))
    return judged.select(*kept, "host", "path", "rule", "verdict")
