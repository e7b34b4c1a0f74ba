"""Verdicts on web addresses by rules and by how the pages of a path template were labelled.

For each host, paths form a tree of segments. Numbers within a segment vary, so they become
``#``. Level by level, branches whose labels don't tell them from their siblings, or that
few pages have, are merged into ``*``. What is left of a path is its template, and a template is
rejected where the smoothed share of bad labels is high. A rule, where one fits, decides
before the template does. Branches with too few labelled pages to tell any of their paths apart
are finished in one step, however deep they are.
"""

from __future__ import annotations

import itertools
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.common import stored

SUPPORT = 30  # labelled pages that a branch needs to stay apart from its siblings
APART = 2.6  # standard errors between a branch's and its siblings' shares of bad labels
SMOOTHING = 20  # labels' worth of the overall share that each template starts with
REJECT = 0.5  # smoothed share of bad labels from which a template is rejected

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of an address; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) whose host is the page's or above it, and whose path begins the page's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def finish_small(tree: DataFrame, level: int) -> DataFrame:
    """Templates of paths in branches below ``SUPPORT``: from ``level`` on, a segment stays if all paths that reach it share it."""
    rest = F.slice("parts", level + 1, F.greatest(F.size("parts") - level, F.lit(0)))
    segments = tree.select("host", "template", F.posexplode(rest).alias("at", "part")).groupBy("host", "template", "at").agg(F.min("part").alias("least"), F.max("part").alias("most"))
    name = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise("*")
    names = segments.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("at", name.alias("name")))).alias("names"))  # as many as the deepest path has
    own = F.slice(F.col("names.name"), F.lit(1), F.size(rest))
    tail = F.when(F.size(rest) > 0, F.concat(F.lit("/"), F.array_join(own, "/"))).otherwise("")
    return tree.join(names, ["host", "template"], "left").select("host", "shape", "labelled", "bad", F.concat("template", tail).alias("template"))


def learn_templates(paths: DataFrame) -> DataFrame:
    """``host, shape, template, bad_share`` for distinct ``host, shape`` with counts ``labelled, bad``."""
    columns = ["host", "shape", "labelled", "bad", "template"]
    tree, ended = paths.withColumn("template", F.lit("")), []
    for level in itertools.count():
        sizes = tree.groupBy("host", "template").agg(F.sum("labelled").alias("below"))
        parts = F.split(F.substring("shape", 2, 1 << 30), "/", -1)
        tree = stored(tree.join(sizes, ["host", "template"]).withColumn("parts", parts).withColumn("part", F.get("parts", F.lit(level))))
        large = F.col("below") >= SUPPORT
        ended += [finish_small(tree.where(~large), level), tree.where(large & F.col("part").isNull()).select(columns)]
        tree = tree.where(large & F.col("part").isNotNull())
        if tree.isEmpty():
            break
        branches = tree.groupBy("host", "template", "part").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
        parents = branches.groupBy("host", "template").agg(F.count("*").alias("kinds"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
        others = F.col("all_n") - F.col("n")
        share = F.col("all_b") / F.col("all_n")
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / others))
        differs = (F.col("n") >= SUPPORT) & (others > 0) & (F.abs(F.col("b") / F.col("n") - (F.col("all_b") - F.col("b")) / others) > APART * error)
        named = stored(branches.join(parents, ["host", "template"]).where((F.col("kinds") == 1) | F.when((F.col("n") > 0) & (others > 0), differs)))
        names = named.select("host", "template", "part", F.col("part").alias("name"))
        step = F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))
        tree = tree.join(names, ["host", "template", "part"], "left").select("host", "shape", "labelled", "bad", F.concat("template", step).alias("template"))
    tree = stored(reduce(DataFrame.unionByName, ended))
    labelled, bad = tree.agg(F.sum("labelled"), F.sum("bad")).first()
    usual = bad / labelled if labelled else 0.0
    leaves = tree.groupBy("host", "template").agg(((F.sum("bad") + SMOOTHING * usual) / (F.sum("labelled") + SMOOTHING)).alias("bad_share"))
    return tree.select("host", "shape", "template").join(leaves, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, blocked: list[str], allowed: list[str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict, template, bad_share`` of every row.

    ``labels`` has ``key`` and a boolean ``bad``; where a key has several labels, one bad
    label counts. The verdict is ``block`` or ``allow``: the longest fitting rule's, else
    ``block`` for a template whose smoothed share of bad labels is at least ``REJECT``. A null
    address has an empty host and path and its own template. Repeated rows are judged each,
    rows with a null key have no labels, other columns are ignored, and an empty table gives an
    empty table.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path")).withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))
    marks = labels.where(F.col(key).isNotNull() & F.col("bad").isNotNull()).groupBy(F.col(key).alias("labelled_key")).agg(F.max(F.col("bad").cast("long")).alias("bad"))
    paths = rows.join(marks, F.col(key) == F.col("labelled_key"), "left").groupBy("host", "shape")
    counts = paths.agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    learned = stored(learn_templates(counts))
    rule = fitting_rule(F.col("host"), F.col("path"), [*blocked, *allowed])
    by_rule = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
    by_template = F.when(F.col("bad_share") >= REJECT, "block").otherwise("allow")
    judged = rows.join(learned, ["host", "shape"]).withColumn("rule", rule)
    return judged.select(key, "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "bad_share")
