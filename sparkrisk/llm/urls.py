"""URL filtering in pure Spark SQL, using explicit rules and path templates learned from labelled pages.

Each host's templates form a tree that is built one path segment at a time:

* A segment that is rare under its parent is treated as a variable. It is replaced by the wildcard ``#`` if it contains
  a digit, and ``?`` otherwise. Neither character can occur in a path.
* All other segments are branches. Those whose bad-page rate doesn't differ significantly from their parent's are
  merged, as are those that differ from it but have similar rates. A merged branch has a name like ``de|?``, and its
  segments pool their counts at all deeper levels.

A complete template is blocked if its smoothed bad-page rate is high. Every step aggregates before shuffling and joins
through ``Lookup``, so the data may be arbitrarily skewed towards one host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from sparkrisk.frames import collect_aggregates
from sparkrisk.functions.numeric import double
from sparkrisk.llm.texts import named
from sparkrisk.operators.joins import Lookup, lookup_join
from sparkrisk.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# A rule matches URLs on its host, or any subdomain, whose path starts with the rule's path.
RULE_SCHEMA = "verdict string, host string, path string"

_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ["n_pages", "n_labelled", "n_bad"]

# Number of bad-page rate bands. Branches that differ significantly from their parent are merged within each band.
_N_BANDS = 5


@dataclass(frozen=True)
class TemplateTree:
    """Per-depth lookups from (parent, segment) to branch, plus the purity of each labelled template."""

    branches: Sequence[Lookup]
    purities: Lookup
    max_depth: int


def split_url(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def learn_templates(
    pages: DataFrame,
    url_column: str = "url",
    bad_column: str = "is_bad",
    min_pages: int = 10,
    significance: float = 3.0,
    prior_pages: float = 5.0,
    max_depth: int = 6,
) -> TemplateTree:
    """Build the template tree from all pages. Unlabelled pages affect its structure but don't count towards purity.

    A segment needs ``min_pages`` pages to become a branch, and an absolute z-score of at least ``significance`` to
    differ from its parent. A template's purity is its bad-page rate, smoothed with ``prior_pages`` pseudo-counts at the
    global rate. The path beyond ``max_depth`` becomes one final segment, with numbers replaced by wildcards.
    Duplicate rows are counted separately.
    """
    urls = pages.select(
        *split_url(named(url_column)), named(bad_column).cast("boolean").alias("is_bad")
    )
    paths = urls.groupBy(
        "host", lit("").alias("template"), _split_path_segments(max_depth).alias("rest")
    ).agg(
        expr("count(1) AS n_pages"),
        expr("count(is_bad) AS n_labelled"),
        expr("count_if(is_bad) AS n_bad"),
    )
    paths = checkpoint(paths)
    global_stats = collect_aggregates(
        paths, depth="max(size(rest))", share="try_divide(sum(n_bad), sum(n_labelled))"
    )

    branches = []
    for _ in range(global_stats["depth"] or 0):
        branches.append(
            Lookup.of(
                _find_branches(paths, min_pages, significance), [*_NODE_KEYS, "segment"]
            )
        )
        paths = checkpoint(
            _sum_counts(_descend(paths, branches[-1]), *_NODE_KEYS, "rest")
        )

    purity = f"(n_bad + {double(prior_pages * (global_stats['share'] or 0))}) / (n_labelled + {double(prior_pages)})"
    purities = paths.where("n_labelled > 0").selectExpr(
        *_NODE_KEYS, f"{purity} AS purity"
    )
    return TemplateTree(branches, Lookup.of(purities, _NODE_KEYS), max_depth)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: DataFrame,
    url_column: str = "url",
    min_purity: float = 0.7,
) -> DataFrame:
    """Add ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``, replacing columns of those names.

    ``rules`` follows ``RULE_SCHEMA`` and can be any size; rules containing nulls are ignored. The longest matching rule
    applies, and block rules win ties. If no rule matches, a URL is blocked when its template's purity is at least
    ``min_purity``. Templates without labelled pages have null purity and are allowed. Null and malformed URLs get an
    empty host and path, and are classified like any other URL.
    """
    df = pages.select(struct("*").alias("page"), *split_url(named(url_column)))
    df = df.withColumns(
        {"template": lit(""), "rest": _split_path_segments(tree.max_depth)}
    )
    for branches in tree.branches:
        df = _descend(df, branches)
    unseen_segments = transform(
        "rest", lambda segment: concat(lit("/"), _to_wildcard(segment))
    )
    df = tree.purities.join_to(
        df.withColumn("template", concat("template", array_join(unseen_segments, "")))
    )

    df = _join_longest_matching_rule(df, rules)
    template_verdict = when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    df = df.withColumns(
        {"rule": col("fit.name"), "verdict": coalesce("fit.verdict", template_verdict)}
    )
    added_columns = ["host", "path", "template", "purity", "rule", "verdict"]
    original_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_columns
    ]
    return df.select(*original_columns, *added_columns)


def _split_path_segments(max_depth: int) -> Column:
    segments = f"slice(split(path, '/', {max_depth + 2}), 2, {max_depth + 1})"
    remainder = "regexp_replace(segment, '[0-9]+', '#')"
    return expr(
        f"transform({segments}, (segment, depth) -> if(depth < {max_depth}, segment, {remainder}))"
    )


def _to_wildcard(segment: Column) -> Column:
    return (
        when(segment == "", segment).when(segment.rlike("[0-9#]"), "#").otherwise("?")
    )


def _sum_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _find_branches(paths: DataFrame, min_pages: int, significance: float) -> DataFrame:
    """Map each next-level segment with at least ``min_pages`` pages to the name of its merged ``branch``."""
    paths = paths.where("size(rest) > 0")
    parents = _sum_counts(paths, *_NODE_KEYS).where(col("n_pages") >= min_pages)
    parents = parents.selectExpr(*_NODE_KEYS, "try_divide(n_bad, n_labelled) AS usual")
    children = _sum_counts(paths, *_NODE_KEYS, expr("rest[0] AS segment")).where(
        col("n_pages") >= min_pages
    )

    z_score = "try_divide(abs(n_bad - n_labelled * usual), sqrt(n_labelled * usual * (1 - usual)))"
    band = f"least({_N_BANDS - 1}, {_N_BANDS} * n_bad div n_labelled)"
    bucket = f"if({z_score} >= {double(significance)}, {band}, -1) AS kind"
    bucketed = checkpoint(
        lookup_join(children, parents, _NODE_KEYS).selectExpr(
            *_NODE_KEYS, "segment", bucket
        )
    )
    names = bucketed.groupBy(*_NODE_KEYS, "kind").agg(
        expr("min(segment) || if(count(1) > 1, '|?', '') AS branch")
    )
    return lookup_join(bucketed, names, [*_NODE_KEYS, "kind"]).drop("kind")


def _descend(df: DataFrame, branches: Lookup) -> DataFrame:
    """Pop the first segment of ``rest``, if any, and append its branch name or wildcard to ``template``."""
    df = branches.join_to(df.withColumn("segment", get("rest", 0)))
    template = concat_ws(
        "/",
        "template",
        coalesce("branch", when(size("rest") > 0, _to_wildcard(df.segment))),
    )
    remaining_segments = F.slice("rest", 2, size("rest"))
    return df.withColumns({"template": template, "rest": remaining_segments}).drop(
        "segment", "branch"
    )


def _join_longest_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as ``fit``, with one host suffix join per distinct label count in rule hosts."""
    rule = "struct(length(host || path) AS length, verdict, host || path AS name, path AS prefix)"
    rules_by_host = rules.dropna(subset=["verdict", "host", "path"]).groupBy(
        col("host").alias("suffix")
    )
    lookup = Lookup.of(
        rules_by_host.agg(expr(f"collect_set({rule}) AS rules")), ["suffix"]
    )
    longest_match = expr(
        "greatest(fit, array_max(filter(rules, rule -> startswith(path, rule.prefix))))"
    )
    null_rule = lit(None).cast(
        "struct<length: int, verdict: string, name: string, prefix: string>"
    )
    df = df.withColumn("fit", null_rule)
    for n_labels in collect_aggregates(
        lookup.table, sizes="collect_set(size(split(suffix, '[.]')))"
    )["sizes"]:
        df = lookup.join_to(
            df.withColumn("suffix", substring_index("host", ".", -n_labels))
        )
        df = df.withColumn("fit", longest_match).drop("suffix", "rules")
    return df
