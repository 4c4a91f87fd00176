"""URL filtering with explicit allow/block rules and a tree of path templates learned per host."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.llm.columns import ascii_lower, text_or_empty
from nextread.llm.tables import materialize
from nextread.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Template placeholders: one for variable or rare segments, and one for merged similar siblings.
WILDCARD, MERGED = "*", "{similar}"
# Matches path segments that look variable: numbers, dates, and ids or hashes with several digits.
VARIABLE_SEGMENT_PATTERN = r"^\d|\d\D*+\d\D*+\d"
COUNT_COLUMNS = ("pages", "labelled", "unwanted")
# Keywords that indicate gambling, drug, adult, advertising and spam sites.
UNWANTED_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Parameters for building the template tree and classifying its templates.

    A branch keeps its literal segment if its unwanted-label rate differs from that of its siblings by more than
    ``critical_z`` standard errors. Otherwise it becomes a wildcard if it has fewer than ``min_pages`` pages or
    less than ``min_share`` of its parent's pages. Remaining siblings are merged if their labels are similar.

    A template's purity is its unwanted-label rate, smoothed with ``prior_weight`` pseudo-counts at the rate
    ``prior``. Templates with a purity of at least ``min_purity`` are blocked. Paths are split into at most
    ``depth`` segments, with the last one holding the remainder.
    """

    depth: int = 6
    min_pages: int = 3
    min_share: float = 0.02
    critical_z: float = 1.96
    prior: float = 0.1
    prior_weight: float = 1.0
    min_purity: float = 0.75


def has_unwanted_word(url: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Return a weak label: true if the URL contains one of ``words`` delimited by non-letters, otherwise null."""
    return F.when(
        F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.lit(list(words))), True
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    unwanted: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each ``(page_id, url)`` row, returning ``(page_id, host, path, rule, verdict, template, purity)``.

    The longest matching rule sets the verdict, with ties broken by rule order. Unmatched pages fall back to
    their template. Templates are learned using rule verdicts as labels, or the boolean expression ``unwanted``
    for unmatched pages where it is not null. A template with no labels gets the prior as its purity.

    A URL that is null, empty or missing ``://`` gets an empty host and path. URLs are never truncated.
    Rows are not deduplicated, null ids are preserved, and empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    label = F.lit(unwanted).cast("boolean")
    parsed = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        label.alias("label"),
    )
    urls = materialize(
        parsed.withColumns(
            {
                "fitting": _match_longest_rule(rules),
                "shape": _normalize_path(F.col("path")),
            }
        )
    )
    labelled = urls.withColumn(
        "label", F.coalesce(F.col("fitting.verdict") == BLOCK, "label")
    )
    with_templates = salted_join(
        urls,
        learn_templates(labelled, settings),
        ["host", "shape"],
        by=F.struct("page_id", "path"),
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fitting.verdict", template_verdict).alias("verdict")
    return with_templates.select(
        "page_id", "host", "path", "fitting.rule", verdict, "template", "purity"
    )


def learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn path templates from ``(host, shape, label)`` rows, where ``shape`` is the normalized path.

    Returns ``(host, template, shape, purity)`` for each distinct host and shape. The trees of all hosts are built
    together, level by level, from aggregated counts, so no task has to hold all the URLs of a host.
    """
    count_exprs = (
        F.count("*").alias("pages"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("unwanted"),
    )
    shapes = materialize(
        urls.groupBy("host", "shape")
        .agg(*count_exprs)
        .withColumn("template", F.lit(""))
    )
    segments = F.split("shape", "/", settings.depth)
    for level in range(shapes.agg(F.max(F.size(segments))).first()[0] or 0):
        with_segment = shapes.withColumn("segment", F.get(segments, level))
        active = with_segment.filter(F.col("segment").isNotNull())
        finished = with_segment.filter(F.col("segment").isNull())
        with_branch_name = active.join(
            _assign_branch_names(active, settings), ["host", "template", "segment"]
        )
        extended = with_branch_name.withColumn(
            "template", F.concat_ws("/", "template", "name")
        ).drop("name")
        shapes = materialize(extended.unionByName(finished).drop("segment"))
    purity = (F.sum("unwanted") + settings.prior * settings.prior_weight) / (
        F.sum("labelled") + settings.prior_weight
    )
    templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return salted_join(
        shapes.drop(*COUNT_COLUMNS), templates, ["host", "template"], by="shape"
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_path(path: Column) -> Column:
    """Drop empty path segments and replace those that look variable with wildcards."""
    segments = F.array_remove(F.split(path, "/"), "")
    normalized = F.transform(
        segments,
        lambda part: F.when(part.rlike(VARIABLE_SEGMENT_PATTERN), WILDCARD).otherwise(
            part
        ),
    )
    return F.array_join(normalized, "/")


def _differs_from_siblings(critical_z: float) -> Column:
    """Return whether a branch's unwanted-label rate differs from its siblings' under a two-proportion z-test."""
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    rate_diff = F.try_divide("unwanted", n_branch) - F.try_divide(
        F.col("all_unwanted") - F.col("unwanted"), n_siblings
    )
    pooled_rate = F.try_divide("all_unwanted", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide("all_labelled", n_branch.cast("double") * n_siblings)
    )
    return F.coalesce(rate_diff * rate_diff > critical_z**2 * variance, F.lit(False))


def _assign_branch_names(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each segment to a child node of its template, returning ``(host, template, segment, name)``."""
    parent_keys = ["host", "template"]
    branches = materialize(
        shapes.groupBy(*parent_keys, "segment").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
    )
    parent_totals = branches.groupBy(*parent_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in COUNT_COLUMNS)
    )
    is_rare = F.col("pages") < F.greatest(
        F.lit(settings.min_pages), settings.min_share * F.col("all_pages")
    )
    is_comparable = F.col("labelled").between(1, F.col("all_labelled") - 1)
    name = (
        F.when(
            _differs_from_siblings(settings.critical_z)
            | (F.col("segment") == WILDCARD),
            F.col("segment"),
        )
        .when(is_rare, WILDCARD)
        .when(is_comparable, MERGED)
        .otherwise(F.col("segment"))
    )
    return salted_join(branches, parent_totals, parent_keys, by="segment").select(
        *parent_keys, "segment", name.alias("name")
    )
