"""Classify URLs using explicit rules, falling back to per-host path templates.

Each host's paths form a tree that is generalised level by level. Sibling nodes are merged into the
wildcard ``*`` if they look like identifiers, are rare, or have a block rate similar to the others.
Each leaf is a template. A template is blocked if its smoothed fraction of bad labels reaches a
threshold, and that verdict also applies to its unlabelled pages.

Building the tree only shuffles counts per distinct path, so it scales to hosts of any size.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.documents import share
from tallyweir.operators.joins import skew_join
from tallyweir.storage.scratch import save

ALLOW, BLOCK = "allow", "block"
WILDCARD, DEEPER = "*", "**"

# Words in a URL that suggest gambling, adult, pharmacy or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "escort",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Matches segments that start with a digit, contain three consecutive digits or are long hex IDs.
_IDENTIFIER = r"^[0-9]|[0-9]{3}|^[0-9a-fA-F-]{16,}+$"
_COUNTS = ("n_pages", "n_labelled", "n_bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PathTree:
    """Settings for building and classifying path templates.

    Attributes:
        depth: Maximum tree depth; deeper segments collapse into ``**``. Unlimited if ``None``.
        min_pages: Branches with fewer pages than this are considered rare.
        max_z: Maximum z-score at which a branch is considered similar to its siblings.
        smoothing: Pseudocount of good labels added when computing a template's purity (its
            fraction of bad labels).
        min_purity: Templates with at least this purity are blocked.
    """

    depth: int | None = None
    min_pages: int = 3
    max_z: float = 2.0
    smoothing: float = 1.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    tree: PathTree = PathTree(),
) -> DataFrame:
    """Return the host, path, rule, verdict, template and purity for each ``page_id`` and ``url``.

    The longest matching rule applies, with ties broken by rule order. Matching rules also provide
    labels for the tree. ``is_bad`` labels the remaining pages as true, false or null; by default,
    URLs containing any of ``SPAM_WORDS`` are labelled bad. URLs that are null or lack ``://`` get
    an empty host and path, have no template and are allowed.
    """
    if is_bad is None:
        is_bad = F.when(has_word(F.col("url"), SPAM_WORDS), True)
    parsed = _apply_rules(pages.select("page_id", "url", is_bad.alias("is_bad")), rules)
    parsed = parsed.withColumn("segments", _segments(F.col("path"), tree))

    templates = _templates(parsed.filter("host != ''"), tree)
    scored = skew_join(parsed, templates, ["host", "segments"], "left")
    template_verdict = F.when(F.col("purity") >= tree.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("ruling.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def has_word(url: Column, words: Sequence[str]) -> Column:
    """Return whether the URL contains any of ``words`` with no adjacent letters, ignoring case."""
    return url.rlike(f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])")


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def extract_url_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("url", "://([^/?#]*+)([^?#]*+)", group), F.lit("")
        )

    host = F.translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.withColumns({"host": host, "path": extract_url_part(2)})
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    with_rules = parsed.withColumn("ruling", F.coalesce(*rule_matches, no_match))
    return with_rules.withColumn(
        "is_bad", F.coalesce(F.col("ruling.verdict") == BLOCK, "is_bad")
    )


def _segments(path: Column, tree: PathTree) -> Column:
    def mask_identifier(segment: Column) -> Column:
        return F.when(segment.rlike(_IDENTIFIER), WILDCARD).otherwise(segment)

    segments = F.transform(F.array_remove(F.split(path, "/"), ""), mask_identifier)
    if tree.depth is None:
        return segments
    truncated = F.slice(segments, 1, tree.depth + 1)
    return F.transform(
        truncated, lambda x, level: F.when(level == tree.depth, DEEPER).otherwise(x)
    )


def _totals(paths: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    aggs = {name: F.sum(name) for name in _COUNTS} | extra_aggs
    return paths.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))


def _templates(parsed: DataFrame, tree: PathTree) -> DataFrame:
    """Compute ``template`` and ``purity`` for each distinct (``host``, ``segments``) pair."""
    path_counts = parsed.groupBy("host", "segments").agg(
        F.count("*").alias("n_pages"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    has_remaining = F.size("rest") > 0
    roots = path_counts.withColumns({"template": F.lit(""), "rest": F.col("segments")})
    paths = save(roots, n_open=F.count_if(has_remaining))
    while paths.figures["n_open"]:
        expanded = _expand_next_level(paths.rows.filter(has_remaining), tree)
        completed = paths.rows.filter(~has_remaining)
        paths = paths.advance(
            completed.unionByName(expanded), n_open=F.count_if(has_remaining)
        )

    purity = F.try_divide("n_bad", F.col("n_labelled") + tree.smoothing).alias("purity")
    purities = _totals(paths.rows, "host", "template").select(
        "host", "template", purity
    )
    return skew_join(paths.rows.drop("rest", *_COUNTS), purities, ["host", "template"])


def _expand_next_level(paths: DataFrame, tree: PathTree) -> DataFrame:
    """Generalise the next segment of each path and move it from ``rest`` to ``template``.

    Merged nodes share a subtree. Levels that must have the same outcome are processed in one step:
    the common prefix of a node's paths, or all levels below a rare node.
    """
    parent_keys = ["host", "template"]
    child_keys = ["host", "template", "segment"]
    paths = paths.withColumn("segment", F.get("rest", 0))
    children = _totals(paths, *child_keys, low=F.min("rest"), high=F.max("rest"))
    parents = _totals(children, *parent_keys, low=F.min("low"), high=F.max("high"))
    segment_matches = F.zip_with("low", "high", lambda low, high: low.eqNullSafe(high))
    prefix_length = (
        F.array_position(F.array_append(segment_matches, False), False).cast("int") - 1
    )
    stride = F.when(
        F.col("n_pages") >= tree.min_pages, F.greatest(prefix_length, F.lit(1))
    )
    parents = parents.select(
        *parent_keys, F.struct(*_COUNTS).alias("family"), stride.alias("stride")
    )
    keep_literal = (F.col("n_pages") >= tree.min_pages) & ~_is_similar_to_siblings(tree)
    steps = skew_join(children, parents, parent_keys).select(
        *child_keys, "stride", keep_literal.alias("own")
    )

    def generalise(segment: Column) -> Column:
        return F.when(F.col("own") | (segment == DEEPER), segment).otherwise(WILDCARD)

    n_levels = F.coalesce("stride", F.size("rest"))
    template = F.concat_ws(
        "/", "template", F.transform(F.slice("rest", 1, n_levels), generalise)
    )
    rest = F.slice("rest", n_levels + 1, F.size("rest"))
    expanded = skew_join(paths, steps, child_keys).withColumns(
        {"template": template, "rest": rest}
    )
    return expanded.drop("segment", "stride", "own")


def _is_similar_to_siblings(tree: PathTree) -> Column:
    """Compare bad-label rates with a two-proportion z-test; false if either side has no labels."""
    parent = F.col("family")
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    sibling_labelled = parent.n_labelled - n_labelled
    sibling_bad = parent.n_bad - n_bad
    pooled = share(parent.n_bad, parent.n_labelled)
    variance = (
        pooled
        * (1 - pooled)
        * (share(F.lit(1), n_labelled) + share(F.lit(1), sibling_labelled))
    )
    difference = F.abs(share(n_bad, n_labelled) - share(sibling_bad, sibling_labelled))
    return (
        (n_labelled > 0)
        & (sibling_labelled > 0)
        & (difference <= tree.max_z * F.sqrt(variance))
    )
