"""Judge URLs by explicit rules and by a tree of path templates, with built-in functions only.

Per host, the tree is grown one path level at a time. Numbers, ids and rare segments become
wildcards, and sibling branches whose labelled URLs are bad about equally often are merged. A
template is rejected if the smoothed share of bad URLs under it is high, so URLs without a label
are judged by others of their kind.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    get,
    lag,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.operators.joins import join_skewed_keys
from tallyhouse.workspace import (
    materialize,
    materialize_and_aggregate,
    make_unique_name,
)

ALLOW, BLOCK = "allow", "block"

# Words in a URL that mark spam, and signs of which real prose has few.
SPAM_WORDS_PATTERN = "ads|adult|bets|betting|casino|pills|porn|spam|viagra|xxx"
_JUNK_SYMBOLS = "#*$%|!"

_IDENTIFIER_PATTERN = r"(?<![0-9A-Za-z])(?:\p{XDigit}{8}-[\p{XDigit}-]{27}|\p{XDigit}{16,}+)(?![0-9A-Za-z])"
_HTML_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """Fits a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class TreeSettings(NamedTuple):
    """How templates are formed and judged.

    A segment is variable unless it has ``min_urls``, however large its host. Paths are followed to
    any depth; from level ``levels`` on, one wildcard stands for the whole rest where too few URLs
    go on for a fixed segment. Branches with at least ``min_labels`` are merged unless their bad
    shares are over ``max_z`` standard errors apart or lie on either side of ``reject_from``.
    ``smoothing`` URLs of the host's share are added to each template, and as many of ``prior`` to
    each host. A template is rejected from a smoothed bad share of ``reject_from``.
    """

    levels: int = 5
    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 1.96
    smoothing: float = 4.0
    prior: float = 0.1
    reject_from: float = 0.7


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    url: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, its ``bad_share`` and the ``verdict``.

    ``is_bad`` labels the rows and is null where nothing is known. The longest rule that fits
    decides; among equally long ones that with the longer host, and then one that blocks. Without a
    rule the template decides.

    A null URL, or one without ``://``, has an empty host and path and is judged like any other.
    Repeated rows count as often as they occur and stay repeated. No rows give no rows.
    """
    host = extract_host(col(url))
    path = extract_path(col(url))
    labelled = pages.select(
        host.alias("host"), _normalize_path(path).alias("shape"), is_bad.alias("is_bad")
    )
    names = {
        name: make_unique_name(name)
        for name in ("host", "shape", "urls", "template", "bad_share")
    }
    templates = (
        _build_templates(labelled, settings).select(*names).withColumnsRenamed(names)
    )

    keys = {names["host"]: host, names["shape"]: _normalize_path(path)}
    matched = join_skewed_keys(
        pages.withColumns(keys), templates, list(keys), names["urls"]
    )
    rule = _match_longest_rule(rules, col("host"), col("path"))
    by_template = when(
        col(names["bad_share"]) >= settings.reject_from, BLOCK
    ).otherwise(ALLOW)
    judgement = {
        "rule": rule["name"],
        "template": col(names["template"]),
        "bad_share": col(names["bad_share"]),
        "verdict": coalesce(rule["verdict"], by_template),
    }
    located = matched.withColumns({"host": col(names["host"]), "path": path})
    return located.withColumns(judgement).drop(*names.values())


def is_likely_spam(url: Column, html: Column, max_junk_share: float = 0.05) -> Column:
    """A weak label: the URL has a spam word, or the page is full of signs. Null if not fetched."""
    text = regexp_replace(html, _HTML_MARKUP_PATTERN, "")
    signs = regexp_count(text, lit(f"[{_JUNK_SYMBOLS}]"))
    spam = concat(extract_host(url), extract_path(url)).rlike(
        f"(?<![a-z])(?:{SPAM_WORDS_PATTERN})(?![a-z])"
    )
    return spam | (signs > max_junk_share * length(text))


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def if_fits(rule: UrlRule) -> Column:
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(on_host & path.startswith(rule.path), outcome)

    ranked = sorted(
        rules, key=lambda one: (-len(one.name), -len(one.host), one.verdict != BLOCK)
    )
    no_rule = lit(None).cast("struct<name string, verdict string>")
    return coalesce(*map(if_fits, ranked), no_rule)


def _normalize_path(path: Column) -> Column:
    """The path without empty segments, and with wildcards for ids and numbers."""
    general = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return btrim(regexp_replace(general, "/+", "/"), lit("/"))


def _build_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` and its ``bad_share`` for each ``host`` and ``shape``."""
    counted = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes = materialize(counted)

    def smoothed(prior: Column) -> Column:
        weight = settings.smoothing
        return (F.sum("bad") + weight * prior) / (F.sum("labelled") + weight)

    hosts = shapes.groupBy("host").agg(
        F.sum("urls").alias("host_urls"),
        smoothed(lit(settings.prior)).alias("host_bad_share"),
    )
    root = {"template": col("host"), "rest": array_remove(split("shape", "/"), "")}
    tree = _expand_tree(
        join_skewed_keys(shapes, hosts, ["host"], "host_urls").withColumns(root),
        settings,
    )

    leaves = tree.groupBy("template").agg(
        F.sum("urls").alias("template_urls"),
        smoothed(F.max("host_bad_share")).alias("bad_share"),
    )
    return materialize(join_skewed_keys(tree, leaves, ["template"], "template_urls"))


def _expand_tree(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from each shape's ``rest`` to its ``template`` until none is left."""
    goes_on, ended = F.size("rest") > 0, []

    def unfinished(shapes: DataFrame) -> tuple[DataFrame, int]:
        stored, count = materialize_and_aggregate(shapes, count_if(goes_on))
        ended.append(stored.filter(~goes_on))
        return stored.filter(goes_on), count

    level = 1
    tree, left = unfinished(tree)
    while left:
        if level >= settings.levels:
            tree, left = unfinished(_skip_to_branch_point(tree, settings))
        if left:
            tree, left = unfinished(_extend_templates(tree, settings))
        level += 1
    return reduce(lambda one, other: one.union(other), ended).drop("rest")


def _skip_to_branch_point(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Pass at once what cannot split a template: segments that all share, or a rest of few URLs."""
    # What the least and the greatest rest start with, all between them start with too.
    agree = zip_with("least", "greatest", lambda one, other: one.eqNullSafe(other))
    shared = array_position(array_append(agree, False), False).cast("int") - 1
    bounds = tree.groupBy("template").agg(
        F.sum("urls").alias("left"),
        F.min("rest").alias("least"),
        F.max("rest").alias("greatest"),
    )
    forks = bounds.select("template", "left", shared.alias("shared"))

    few = col("left") < settings.min_urls
    passed = when(few, array(lit("*"))).otherwise(F.slice("rest", 1, col("shared")))
    steps = when(few, F.size("rest")).otherwise(col("shared"))
    matched = join_skewed_keys(tree, forks, ["template"], "left")
    return _consume_segments(matched, passed, steps).select(*tree.columns)


def _extend_templates(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by the branch that its next segment falls into."""
    keys = ["template", "segment"]
    going_on = tree.withColumn("segment", get("rest", 0))
    counted = going_on.groupBy(*keys).agg(*(F.sum(n).alias(n) for n in _COUNT_COLUMNS))
    fixed = _merge_similar_siblings(
        materialize(counted.filter(col("urls") >= settings.min_urls)), settings
    )
    branches = materialize(
        fixed.select(*keys, "branch", col("urls").alias("branch_urls"))
    )

    matched = join_skewed_keys(going_on, branches, keys, "branch_urls", "left")
    return _consume_segments(matched, coalesce("branch", lit("*")), lit(1)).select(
        *tree.columns
    )


def _consume_segments(tree: DataFrame, name: Column, steps: Column) -> DataFrame:
    """Add ``name`` to the template in place of the next ``steps`` segments."""
    rest = F.slice("rest", steps + 1, F.size("rest"))
    return tree.withColumns(
        {"template": concat_ws("/", "template", name), "rest": rest}
    )


def _merge_similar_siblings(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add ``branch``: one name for siblings with like shares of bad URLs.

    The name holds the first and the last of them, as in ``{de|fr}`` or ``{de|...|fr}``. Shares are
    sorted and cut where the best-labelled siblings of two neighbors differ by a z-test. The windows
    see one row per distinct share, and ``n`` labels allow only about ``n ** (2 / 3)`` of these.
    """
    keys = ["template", "share"]
    labelled = col("labelled")
    bad = col("bad")
    share = col("share")
    has_share = labelled >= max(settings.min_labels, 1)
    segments = segments.withColumn("share", when(has_share, bad / labelled))
    rated = segments.filter(has_share)
    shares = rated.groupBy(*keys).agg(
        *(F.max(n).alias(n) for n in ("labelled", "bad")),
        F.count("*").alias("siblings"),
        F.min("segment").alias("first"),
        F.max("segment").alias("last"),
    )
    in_order = Window.partitionBy("template").orderBy(share)
    last_share, last_labelled, last_bad = (
        lag(x).over(in_order) for x in (share, labelled, bad)
    )

    pooled = try_divide(bad + last_bad, labelled + last_labelled)
    scarcity = try_divide(
        labelled + last_labelled, labelled.cast("double") * last_labelled
    )
    similar = share - last_share <= settings.max_z * sqrt(
        pooled * (1 - pooled) * scarcity
    )
    # Small siblings, each like the next, would otherwise chain a bad section to the clean ones.
    same_side = (share >= settings.reject_from) == (last_share >= settings.reject_from)

    group = Window.partitionBy("template", "group")
    size = F.sum("siblings").over(group)
    first = F.min("first").over(group)
    ends = concat_ws("|", first, when(size > 2, "..."), F.max("last").over(group))
    names = (
        shares.withColumn("opens", ~coalesce(similar & same_side, lit(False)))
        .withColumn("group", count_if("opens").over(in_order))
        .select(
            *keys,
            "siblings",
            when(size > 1, format_string("{%s}", ends)).alias("branch"),
        )
    )
    named = join_skewed_keys(segments, names, keys, "siblings", "left")
    return named.withColumn("branch", coalesce("branch", "segment"))
