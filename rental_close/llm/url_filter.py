"""URL filter: written rules first, then what labelled pages say of a host's path templates.

The paths of a host form a tree of segments. Segments that vary from page to page become
wildcards. Branches whose labelled pages are blocked about as often as those of their siblings
are merged, apart from the wildcards. What remains are the host's path templates. A template is blocked when the
smoothed share of blocked pages among its labelled ones is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Levels of the tree, or as many as the deepest rule has. Pages that share these segments are
#: labelled alike, so what lies deeper belongs to the template of its first levels.
LEVELS = 3
#: A segment with a smaller share of its parent's pages varies from page to page.
MIN_BRANCH = 0.02
#: With fewer labelled segments under a parent, each speaks for itself, not for those that vary.
MIN_LABELLED_SEGMENTS = 5
#: Branches whose blocked shares differ by fewer standard errors are alike.
ALIKE = 2.0
#: A template starts with so many pages' worth of this share of blocked ones.
PRIOR_PAGES, PRIOR_SHARE = 5.0, 0.1
#: What stands in a template for segments that vary, and for merged branches (no path has a "?").
VARIES, MERGED = "*", "?"

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z in lower case; empty for NULL and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text and as verdict; else NULL.

    A rule (verdict, host, path) fits its host and all subdomains where the path begins with
    the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.startswith("path", F.lit(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def tree_levels(rules: list[tuple[str, str, str]]) -> int:
    """How many levels of segments tell apart all pages that the rules label differently."""
    return max([LEVELS, *(len([s for s in path.split("/") if s]) for _, _, path in rules)])


def path_templates(shapes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The template of each path shape, with the labelled and blocked pages of the template.

    ``shapes`` has a row per ``host`` and ``shape`` (array of segments) with its number of
    ``pages``, of ``labelled`` and of ``blocked`` ones.
    """
    counts = ("pages", "labelled", "blocked")
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(levels):
        tree = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        branches = tree.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in counts])
        parents = branches.groupBy("host", "template").agg(
            *[F.sum(c).alias(f"all_{c}") for c in counts], F.count_if(F.col("labelled") > 0).alias("labelled_segments"))
        share = F.try_divide("all_blocked", "all_labelled")
        gap = F.abs(F.try_divide("blocked", "labelled") - share)
        error = F.sqrt(F.try_divide(share * (1 - share), F.col("labelled"))) + 1e-6
        alike = (F.col("labelled") > 0) & (F.col("all_labelled") > F.col("labelled")) & (gap < ALIKE * error)
        speaks = (F.col("labelled") == 0) | (F.col("labelled_segments") >= MIN_LABELLED_SEGMENTS)
        varies = (F.col("pages") < MIN_BRANCH * F.col("all_pages")) & speaks
        choice = branches.join(parents, ["host", "template"]).select(
            "host", "template", "segment",
            F.when(F.col("segment").isin("", VARIES), F.col("segment"))
            .when(varies, VARIES).when(alike, MERGED).otherwise(F.col("segment")).alias("branch"))
        tree = stored(tree.join(choice, ["host", "template", "segment"]).withColumn(
            "template", F.concat_ws("/", "template", "branch")).drop("segment", "branch"), "path-tree")
    totals = tree.groupBy("host", "template").agg(F.sum("labelled").alias("of_labelled"),
                                                  F.sum("blocked").alias("of_blocked"))
    return tree.join(totals, ["host", "template"]).select("host", "shape", "template",
                                                          "of_labelled", "of_blocked")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
                url_col: str = "url", max_blocked: float = 0.5) -> DataFrame:
    """Allow or block every URL.

    Pages that a rule decides are the labelled pages from which the templates of their hosts
    are judged; the other pages get their template's verdict. Returns per row of ``pages``: its
    id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict`` (``allow`` or ``block``),
    ``template`` and ``blocked_share`` (smoothed, of the template). URLs that are NULL or have
    no ``://`` have an empty host and path, which no rule fits, and are allowed. Other columns
    are ignored; repeated rows count as pages of their own.
    """
    levels = tree_levels(rules)
    rule, verdict = matching_rule(rules)
    named = (pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
             .withColumns({"rule": rule, "decided": verdict}))
    # Numbers differ from page to page: with them as wildcards few shapes are left to count.
    segments = F.filter(F.split(F.regexp_replace("path", "[^/]*[0-9][^/]*", VARIES), "/"), lambda s: s != "")
    named = named.withColumn("shape", F.slice(segments, 1, levels))
    shapes = named.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("decided").alias("labelled"),
        F.count(F.when(F.col("decided") == "block", 1)).alias("blocked"))
    share = (F.col("of_blocked") + PRIOR_PAGES * PRIOR_SHARE) / (F.col("of_labelled") + PRIOR_PAGES)
    return (named.join(path_templates(stored(shapes, "path-shapes"), levels), ["host", "shape"], "left")
            .withColumn("blocked_share", share)
            .select(F.col("page_id").alias(id_col), "host", "path", "rule",
                    F.coalesce("decided", F.when(F.col("blocked_share") > max_blocked, "block"),
                               F.lit("allow")).alias("verdict"), "template", "blocked_share"))
