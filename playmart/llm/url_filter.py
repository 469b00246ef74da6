"""Classify URLs with explicit rules and a learned tree of path templates, using only Spark SQL functions.

Each host's paths form a tree. Numbers, ids and rare segments become wildcards, and a branch whose bad-page rate is
close to its siblings' median is merged into the wildcard along with its subtree. A template is blocked if most of its
pages are bad, so a few labelled pages determine the verdict for every URL with that template, fetched or not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    startswith,
    struct,
    try_divide,
    when,
)

from playmart.functions.aggregates import sum_columns
from playmart.llm.frames import materialize
from playmart.llm.word_spans import ascii_lower
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import release

# Maximum number of labels in a domain name.
MAX_HOST_LABELS = 127

_PARENT_KEY = ["host", "template"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates."""

    min_pages: int = 5
    """Segments with fewer pages than this under their parent are treated as wildcards."""
    min_deviation: float = 2.5
    """A branch stays separate if its bad-page rate is more than this many standard errors from the sibling median."""
    smoothing: float = 4.0
    """Weight of the parent's bad-page rate when smoothing a node's rate, as a pseudo-count of labelled pages."""
    max_purity: float = 0.6
    """Templates whose smoothed bad-page rate exceeds this threshold are blocked."""


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each page (``page_id``, ``url``) a ``verdict`` of ``allow`` or ``block``.

    ``is_bad`` is a nullable boolean label. ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches
    URLs on its host and all subdomains by path prefix. The longest match takes precedence, and ``block`` wins ties.
    Rules containing a null are ignored. If no rule matches, the page's template determines the verdict.

    The result also includes ``host``, ``path``, the applied ``rule``, ``template`` and its ``purity``. A URL that is
    null or lacks ``://`` has an empty host and path. With no labels, purity is 0.5. Duplicate rows are all counted
    and preserved, with or without an id. Other columns are ignored, and empty input yields empty output.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    urls = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("bad"),
    )
    urls = materialize(urls.withColumn("shape", _normalize_path(col("path"))))

    shape_lookup = lookup_join(
        _build_templates(urls, settings), _match_rules_to_hosts(urls, rules), ["host"]
    )
    matching_rules = F.filter(
        "rules", lambda rule: startswith(col("path"), rule["path"])
    )
    template_verdict = when(col("purity") > settings.max_purity, "block").otherwise(
        "allow"
    )
    return (
        lookup_join(urls, shape_lookup, ["host", "shape"])
        .withColumn("best", array_max(matching_rules))
        .withColumns(
            {
                "rule": col("best.name"),
                "verdict": coalesce("best.verdict", template_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def lacks_prose(
    html: Column, min_letters: int = 200, max_symbol_ratio: float = 0.08
) -> Column:
    """Flag pages whose visible text has few letters or many symbols, as a cheap label. Null if ``html`` is null."""
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;", ""
    )
    chars = regexp_replace(visible_text, r"[\s.,'-]+", "")
    n_symbols = length(regexp_replace(chars, r"\p{L}+", ""))
    return (length(chars) - n_symbols < min_letters) | (
        n_symbols > max_symbol_ratio * length(chars)
    )


def _normalize_path(path: Column) -> Column:
    """Replace UUIDs, long hex ids and numbers in a path with placeholders, producing its ``shape``."""
    without_ids = regexp_replace(
        path, r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}", "{id}"
    )
    return regexp_replace(without_ids, "[0-9]+", "{n}")


def _match_rules_to_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    name = concat(ascii_lower(col("host")), "path").alias("name")
    rules = rules.dropna(subset=["verdict", "host", "path"]).select(
        ascii_lower(col("host")).alias("domain"),
        struct(length(name), "verdict", name, "path").alias("rule"),
    )
    suffix_lengths = sequence(lit(1), size(split("host", r"\.", MAX_HOST_LABELS)))
    domains = (
        urls.select("host")
        .distinct()
        .select("host", explode(suffix_lengths).alias("labels"))
    )
    domains = domains.selectExpr(
        "host", "substring_index(host, '.', -labels) AS domain"
    )
    return (
        domains.join(rules, "domain")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def _build_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the ``template`` and ``purity`` per host and shape. All trees are built together, breadth-first."""
    shapes = materialize(
        urls.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
    )
    global_bad_rate = shapes.selectExpr("(sum(bad) + 1) / (sum(labelled) + 2)").first()[
        0
    ]
    hosts = shapes.groupBy("host").agg(
        _smoothed_purity(lit(global_bad_rate), settings).alias("purity")
    )
    shapes = lookup_join(shapes, hosts, ["host"]).withColumn("template", lit(""))

    # A node can only split if it has enough pages, more than one shape, and both good and bad labels.
    n_pages, n_labelled, n_bad = (F.sum(name) for name in ("pages", "labelled", "bad"))
    may_split = (
        (n_pages >= settings.min_pages)
        & (F.count("*") > 1)
        & (n_bad > 0)
        & (n_bad < n_labelled)
    )
    should_expand = expr("remaining > 0 AND may_split")

    finished = []
    for depth in count(1):
        shapes = shapes.withColumn("remaining", size(split("shape", "/")) - depth)
        shapes = materialize(
            shapes.withColumn("segment", get(split("shape", "/"), depth))
        )
        nodes = (
            shapes.filter("remaining > 0")
            .groupBy(*_PARENT_KEY)
            .agg(may_split.alias("may_split"))
        )
        previous_shapes = shapes
        shapes = materialize(lookup_join(shapes, nodes, _PARENT_KEY))
        release(previous_shapes)
        finished.append(shapes.filter(~should_expand))
        shapes = shapes.filter(should_expand).drop("may_split")
        if shapes.isEmpty():
            return _pad_with_wildcards(
                reduce(DataFrame.unionByName, finished), settings
            )
        shapes = lookup_join(
            shapes.drop("purity"),
            _assign_child_nodes(shapes, settings),
            [*_PARENT_KEY, "segment"],
        )
        shapes = shapes.withColumn(
            "template", concat_ws("/", "template", "child")
        ).drop("child")


def _pad_with_wildcards(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Pad the ``remaining`` levels of nodes that cannot split with wildcards, smoothing their purity in one pass."""

    def smooth(prior: Column, level: Column) -> Column:
        return (level["bad"] + settings.smoothing * prior) / (
            level["labelled"] + settings.smoothing
        )

    leaves = shapes.groupBy(*_PARENT_KEY, "remaining").agg(
        F.max("purity").alias("purity"), *sum_columns("labelled", "bad")
    )
    levels = leaves.filter("remaining > 0").withColumn(
        "level", explode(sequence(lit(1), "remaining"))
    )
    levels = levels.groupBy(*_PARENT_KEY, "level").agg(*sum_columns("labelled", "bad"))
    levels_by_node = levels.groupBy(*_PARENT_KEY).agg(
        expr("sort_array(collect_list(struct(level, labelled, bad))) AS levels")
    )
    purity = coalesce(
        aggregate(F.slice("levels", 1, col("remaining")), "purity", smooth), "purity"
    )
    leaves = lookup_join(leaves, levels_by_node, _PARENT_KEY).select(
        *_PARENT_KEY, "remaining", purity.alias("purity")
    )
    template = expr("concat(template, repeat('/*', remaining)) AS template")
    return lookup_join(
        shapes.drop("purity"), leaves, [*_PARENT_KEY, "remaining"]
    ).select("host", "shape", template, "purity")


def _assign_child_nodes(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each segment under a template to its ``child`` node and that node's ``purity``."""
    segments = shapes.groupBy(*_PARENT_KEY, "purity", "segment").agg(
        *sum_columns("pages", "labelled", "bad")
    )
    branch = when(col("pages") >= settings.min_pages, col("segment")).otherwise("*")
    segments = materialize(segments.withColumn("branch", branch))

    # Round to whole percentages to bound the median's aggregation state, regardless of the number of branches.
    bad_percent = F.round(100 * try_divide(F.sum("bad"), F.sum("labelled"))).alias(
        "percent"
    )
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY percent) / 100").alias(
        "typical"
    )
    median_rates = (
        segments.groupBy(*_PARENT_KEY, "branch")
        .agg(bad_percent)
        .groupBy(*_PARENT_KEY)
        .agg(median)
    )

    midpoint_rate = expr("((bad + 1) / (labelled + 2) + typical) / 2")
    std_error = sqrt(col("labelled") * midpoint_rate * (1 - midpoint_rate))
    is_outlier = (
        expr("abs(bad - labelled * typical)") > settings.min_deviation * std_error
    )
    merged = lookup_join(segments, median_rates, _PARENT_KEY).withColumn(
        "child", when(is_outlier, col("branch")).otherwise("*")
    )
    children = merged.groupBy(*_PARENT_KEY, "child").agg(
        _smoothed_purity(F.max("purity"), settings).alias("purity")
    )
    return lookup_join(
        merged.select(*_PARENT_KEY, "segment", "child"),
        children,
        [*_PARENT_KEY, "child"],
    )


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    return (F.sum("bad") + settings.smoothing * prior) / (
        F.sum("labelled") + settings.smoothing
    )
