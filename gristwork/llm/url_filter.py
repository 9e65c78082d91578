"""Filter URLs with manual rules and a learned tree of path templates, using only built-in Spark functions.

Each host has a tree with one level per path segment. Numbers, hexadecimal IDs and infrequent segments are replaced
with wildcards. Sibling branches whose labelled pages have similar bad rates are merged along with their subtrees,
pooling their label counts. A URL is blocked when its template's purity (the smoothed fraction of bad pages) is high.

Path depth is unlimited. Levels are added while any node can still branch, and the remaining suffixes are matched in
a single step.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.llm.frames import settled
from gristwork.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Matches eight or more hexadecimal digits and hyphens that include a decimal digit, or any sequence of decimal digits.
_VARIABLE_PATTERN = (
    r"(?<![0-9A-Fa-f-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{8,}+(?![G-Zg-z])|[0-9]+"
)

# Number of bad-rate buckets. Siblings are bucketed before merging to bound the number of comparisons per node.
_RATE_STEPS = 10

# Materialize rows after this many levels to keep query plans short and exclude completed paths from later joins.
_LEVELS_PER_PLAN = 4

_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest match as ``struct(rule, verdict)``, or null. Ties prefer the longer host, then block rules."""
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_segments() -> Column:
    return F.array_remove(
        F.split(F.regexp_replace("path", _VARIABLE_PATTERN, WILDCARD), "/"), ""
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]


def _rates_differ(a: Column, b: Column, z: float) -> Column:
    """Compare bad rates with a two-proportion z-test. Unlabelled branches are treated as different from all others."""
    a_size = a["labelled"].cast("double")
    b_size = b["labelled"].cast("double")
    size = a_size + b_size
    bad = (a["bad"] + b["bad"]).cast("double")
    diff = a["bad"] * b_size - b["bad"] * a_size
    return (a_size == 0) | (
        diff * diff * size > z * z * bad * (size - bad) * a_size * b_size
    )


def _descend(df: DataFrame, level: Lookup, depth: int) -> DataFrame:
    """Append the branch matching each row's segment to its ``template``, falling back to the wildcard branch."""
    segment = F.get("segments", depth)
    literal_df = level.join(
        df.withColumn("segment", segment), ["spread"]
    ).withColumnRenamed("branch", "literal")
    joined_df = level.join(
        literal_df.withColumn("segment", F.lit(WILDCARD)), ["spread"]
    )
    branch = F.when(
        segment.isNotNull(), F.coalesce("literal", "branch", F.lit(WILDCARD))
    )
    df = joined_df.withColumn("template", F.concat_ws("/", "template", branch)).drop(
        "segment", "literal", "branch"
    )
    return df if level.is_small else settled(df)


class _TreeTraversal:
    """A level-by-level tree traversal that builds a ``template`` for each ``(host, segments, spread)`` row."""

    def __init__(self, df: DataFrame):
        self.rows = df.withColumn("template", F.lit(""))
        self.depth = 0
        self._ended = []

    @property
    def rest(self) -> Column:
        return F.slice("segments", self.depth + 1, F.size("segments"))

    def descend(self, level: Lookup) -> None:
        if self.depth and self.depth % _LEVELS_PER_PLAN == 0:
            df = settled(self.rows)
            segment = F.get("segments", self.depth)
            self._ended.append(df.filter(segment.isNull()))
            self.rows = df.filter(segment.isNotNull())
        self.rows = _descend(self.rows, level, self.depth)
        self.depth += 1

    def finish(self, tails: Lookup) -> DataFrame:
        """Return all rows, completing each template with the matching prefix of its node's ``tail``, then wildcards."""
        tail = F.coalesce("tail", F.array().cast("array<string>"))
        matches = F.zip_with(
            self.rest,
            tail,
            lambda seg, expected: seg.isNotNull() & expected.isin(seg, WILDCARD),
        )
        mismatches = F.array_append(
            F.transform(matches, lambda is_match: ~is_match.eqNullSafe(True)), True
        )
        n_matched = (F.array_position(mismatches, True) - 1).cast("int")
        branches = F.slice(tail, 1, n_matched), F.array_repeat(
            F.lit(WILDCARD), F.size(self.rest) - n_matched
        )
        df = tails.join(self.rows, ["spread"]).withColumn(
            "template", F.concat_ws("/", "template", *branches)
        )
        return reduce(DataFrame.unionByName, self._ended, df.drop("tail"))


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a template tree.

    A segment needs at least ``min_pages`` pages to stay literal. Siblings are not merged if their bad rates differ by
    more than ``z`` standard errors. ``smoothing`` is the weight of the prior, as a pseudocount of pages.
    """

    min_pages: int = 3
    z: float = 1.96
    smoothing: float = 2.0


class TemplateTree:
    """Per-host path templates learned from ``(host, path, is_bad)`` rows. A null ``is_bad`` means unlabelled."""

    def __init__(self, pages: DataFrame, settings: TreeSettings = TreeSettings()):
        self.settings = settings
        path_counts = pages.groupBy("host", _path_segments().alias("segments")).agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        path_counts = settled(path_counts).withColumn("spread", F.xxhash64("segments"))
        _, labelled, bad = path_counts.agg(*_count_aggregates()).first()
        self._base_rate = bad / labelled if labelled else 0.0
        hosts = path_counts.groupBy("host").agg(
            F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad")
        )
        self._hosts = Lookup(hosts, "host")
        self._levels = []
        traversal = _TreeTraversal(path_counts)
        while (tails := self._tails_below(traversal)).measures["n_forks"]:
            self._levels.append(self._grow(traversal.rows, traversal.depth))
            traversal.descend(self._levels[-1])
        self._tails = tails
        self._templates = Lookup(
            traversal.finish(tails).groupBy(_NODE_KEY).agg(*_count_aggregates()),
            *_NODE_KEY,
        )

    @property
    def templates(self) -> DataFrame:
        """The ``(host, template, pages, labelled, bad)`` table. Merged branches are formatted as ``{first..last}``."""
        return self._templates.table

    def _tails_below(self, traversal: _TreeTraversal) -> Lookup:
        """Return the suffix (``tail``) shared by all paths below each node, or null if the paths diverge.

        Nodes with fewer than ``min_pages`` pages below them are excluded, since only wildcards can follow them.
        """
        descendants = traversal.rows.filter(
            F.size("segments") > traversal.depth
        ).withColumn("rest", traversal.rest)
        nodes = descendants.groupBy(_NODE_KEY).agg(
            *_count_aggregates(),
            F.min("rest").alias("first"),
            F.max("rest").alias("last"),
        )
        tail = F.when(F.col("first") == F.col("last"), F.col("first"))
        tails = nodes.filter(F.col("pages") >= self.settings.min_pages).select(
            *_NODE_KEY, tail.alias("tail")
        )
        return Lookup(tails, *_NODE_KEY, n_forks=F.count_if(F.isnull("tail")))

    def _grow(self, path_counts: DataFrame, depth: int) -> Lookup:
        """Build one tree level, mapping each node's frequent segments and its wildcard to a ``branch``."""
        descendants = path_counts.filter(F.size("segments") > depth)
        children = descendants.groupBy(
            *_NODE_KEY, F.get("segments", depth).alias("segment")
        ).agg(*_count_aggregates())
        generalized = F.when(
            F.col("pages") >= self.settings.min_pages, F.col("segment")
        ).otherwise(WILDCARD)
        bucket = F.coalesce(
            F.floor(F.try_divide(F.col("bad") * _RATE_STEPS, "labelled")), F.lit(-1)
        )
        children = settled(
            children.groupBy(*_NODE_KEY, generalized.alias("segment"))
            .agg(*_count_aggregates())
            .withColumn("step", bucket)
        )
        merged = Lookup(self._merge(children), *_NODE_KEY, "step").join(
            children, ["segment"], "inner"
        )
        return Lookup(
            merged.select(*_NODE_KEY, "segment", "branch"), *_NODE_KEY, "segment"
        )

    def _merge(self, children: DataFrame) -> DataFrame:
        """Scan each node's buckets by ascending bad rate, merging each into the previous group unless rates differ."""

        def merge_bucket(acc: Column, bucket: Column) -> Column:
            pooled = F.struct(
                acc["step"],
                *(
                    (acc[name] + bucket[name]).alias(name)
                    for name in ("labelled", "bad")
                ),
            )
            return F.when(
                _rates_differ(acc, bucket, self.settings.z), bucket
            ).otherwise(pooled.cast(group_type))

        group_type = "struct<step: long, labelled: long, bad: long>"
        segment_bounds = F.min("segment").alias("first"), F.max("segment").alias("last")
        buckets = children.groupBy(*_NODE_KEY, "step").agg(
            *_count_aggregates(), *segment_bounds
        )
        cumulative = F.collect_list(F.struct("step", "labelled", "bad")).over(
            Window.partitionBy(_NODE_KEY).orderBy("step")
        )
        group = F.aggregate(
            "so_far",
            F.struct(F.lit(-1), F.lit(0), F.lit(0)).cast(group_type),
            merge_bucket,
        )
        buckets = buckets.withColumn("so_far", cumulative).withColumn(
            "run", group["step"]
        )
        group_window = Window.partitionBy(*_NODE_KEY, "run")
        first = F.min("first").over(group_window)
        last = F.max("last").over(group_window)
        branch = F.when(first == last, first).otherwise(
            F.format_string("{%s..%s}", first, last)
        )
        return buckets.select(*_NODE_KEY, "step", branch.alias("branch"))

    def rate(self, urls: DataFrame) -> DataFrame:
        """Score ``(page_id, host, path)`` rows, including unseen URLs, adding ``template`` and ``purity``.

        A template's bad rate is smoothed towards the rate of the host's other pages, which is in turn smoothed towards
        the global rate.
        """
        df = urls.select("page_id", "host", "path", _path_segments().alias("segments"))
        traversal = _TreeTraversal(
            df.withColumn("spread", F.xxhash64("page_id", "path"))
        )
        for level in self._levels:
            traversal.descend(level)
        df = self._hosts.join(
            self._templates.join(traversal.finish(self._tails), ["spread"]), ["spread"]
        )
        bad, labelled, host_bad, host_labelled = (
            F.coalesce(name, F.lit(0))
            for name in ("bad", "labelled", "host_bad", "host_labelled")
        )
        weight = self.settings.smoothing
        host_prior = (host_bad - bad + weight * self._base_rate) / (
            host_labelled - labelled + weight
        )
        purity = (bad + weight * host_prior) / (labelled + weight)
        return df.select("page_id", "host", "path", "template", purity.alias("purity"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    block_purity: float = 0.7,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``(page_id, url)`` row, returning ``(page_id, host, path, rule, verdict, template, purity)``.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when its template's purity is at
    least ``block_purity``. The tree is trained on rule verdicts and, where no rule matches, on ``is_bad``, which is
    null for unlabelled pages.

    A null URL, or one without ``://``, has an empty host and path. If there are no labels, all URLs are allowed. Rows
    with a null or duplicate ID are classified normally, and other columns are ignored.
    """
    label = F.lit(None).cast("boolean") if is_bad is None else is_bad
    urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        label.alias("is_bad"),
    )
    rule_match = _longest_matching_rule(rules)
    tree = TemplateTree(
        urls.withColumn("is_bad", F.coalesce(rule_match["verdict"] == BLOCK, "is_bad")),
        settings,
    )
    prediction = F.when(F.col("purity") >= block_purity, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(rule_match["verdict"], prediction)
    return tree.rate(urls).select(
        "page_id",
        "host",
        "path",
        rule_match["rule"].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )
