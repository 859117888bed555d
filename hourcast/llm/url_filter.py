"""Allow or block pages using URL rules, and block the aliases of blocked URLs.

Redirects and canonical links identify two URLs as the same page. Blocks propagate to every alias in
a connected component, so that a mirror or a link shortener can't bypass a rule.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from hourcast.llm.components import connected_components
from hourcast.llm.frames import skew_join, materialize, bind_once
from hourcast.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"

# Regions where tags are plain text, followed by the tags and attributes that point to another URL.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*"""
)
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def evaluate_page_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return a URL verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` have a ``host``, a ``path`` and an ``action`` of allow or block. A rule matches URLs
    on its host or any subdomain by path prefix. The longest match wins, and allow wins ties. Rules
    with another action or no host are ignored, and a null path matches every path.

    A page's own ``rule`` always decides its ``verdict``. Without one, it inherits an ``alias_rule``
    from a URL that it is transitively linked to by its markup or by ``redirects`` (``url``,
    ``target``), crawled or not. Among aliases, an explicit allow takes precedence over any block.
    All other pages are allowed. A URL that is null or lacks ``://`` has an empty ``host`` and
    ``path`` and no aliases. Scheme and fragment are ignored when comparing URLs. Duplicate rows get
    the same verdict.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.select(address(col("url")).alias("a"), "target")
    links = links.select("a", _resolve_url(col("a"), col("target")).alias("b"))
    links = materialize(links).filter("a.host != '' AND b.host != ''")

    page_urls = pages.select("page_id", address(col("url")).alias("address"))
    all_urls = page_urls.select("address").union(links.select(explode(array("a", "b"))))
    evaluated = _match_rules(
        all_urls.groupBy("address").agg(count("*").alias("mentions")), rules
    )
    labels = connected_components(
        links.select(_url_node_key("a").alias("a"), _url_node_key("b").alias("b"))
    )
    nodes = evaluated.withColumn("node", _url_node_key("address")).join(
        labels, "node", "left"
    )
    nodes = materialize(
        nodes.withColumn("component", coalesce("component", "node")).drop("node")
    )

    # "allow" sorts before "block", so the minimum decision takes precedence.
    aggregates = F.min("decision").alias("shared"), count("*").alias("aliases")
    components = materialize(
        nodes.groupBy("component").agg(*aggregates).filter("aliases > 1")
    )
    decisions = materialize(
        skew_join(nodes, components, "component", "aliases", "left")
    )
    return skew_join(page_urls, decisions, "address", "mentions").select(
        "page_id",
        "address.host",
        "address.path",
        "decision.rule",
        coalesce("decision.action", "shared.action", lit(ALLOW)).alias("verdict"),
        when(isnull("decision"), col("shared.rule")).alias("alias_rule"),
    )


def address(url: Column) -> Column:
    """Parse the ASCII-lowercased ``host``, ``path`` and ``query`` after the first ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each page's first canonical link and first meta refresh."""

    def extract_target(tag_pattern: str, attr_pattern: str) -> Column:
        raw_target = regexp_extract(
            regexp_extract("markup", tag_pattern, 0), attr_pattern, 1
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = extract_target(
        _CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN
    ), extract_target(_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN)
    return (
        pages.filter(col("html").rlike("(?i)canonical|refresh"))
        .select(
            "url",
            regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("markup"),
        )
        .select("url", explode(array(*targets)).alias("target"))
        .filter("target != ''")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_node_key(column: str) -> Column:
    path = when(col(f"{column}.path") == "", "/").otherwise(col(f"{column}.path"))
    return concat(f"{column}.host", path, f"{column}.query")


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve a possibly relative ``target`` against ``base`` and return the parsed URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = concat(acc, array(segment))
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    host_prefix = concat(lit("://"), base["host"])
    base_dir = coalesce(regexp_substr(base["path"], lit("(?s)^.*/")), lit("/"))
    segments = split(concat(base_dir, regexp_extract(target, "^[^?#]*", 0)), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    absolute_url = (
        when(target.rlike(f"^{_SCHEME_PATTERN}//"), target)
        .when(target.rlike(f"^{_SCHEME_PATTERN}|^#|^$"), "")
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(host_prefix, target))
        .when(target.startswith("?"), concat(host_prefix, base["path"], target))
        .otherwise(concat(host_prefix, path, regexp_replace(target, "^[^?#]*", "")))
    )
    return bind_once(absolute_url, address)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``decision``, a struct of the best match's ``action`` and ``rule`` text, or null.

    For each domain suffix of a URL, look up the distinct rule path lengths, then join on the URL's
    path prefixes of those lengths. This avoids a cross join for sites with many rules and pages.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("start"),
        "action",
    )
    rules = materialize(
        rules.groupBy("domain", "start").agg(F.min("action").alias("action"))
    )
    prefix_lengths = rules.select("domain", length("start").alias("length")).distinct()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    domains = (
        substring_index("address.host", ".", -n) for n in range(1, max_labels + 1)
    )
    candidates = addresses.withColumn(
        "domain", explode(array_distinct(array(*domains)))
    )
    candidates = lookup(candidates, prefix_lengths, ["domain"], spread_by="address")
    candidates = candidates.withColumn("start", left("address.path", "length"))
    matches = lookup(candidates, rules, ["domain", "start"], spread_by="address")

    rule = concat("domain", "start")
    sort_key = struct(
        -length(rule), struct("action", rule.alias("rule")).alias("decision")
    )
    best_match = F.min(when(isnotnull("action"), sort_key))
    return matches.groupBy(*addresses.columns).agg(
        best_match["decision"].alias("decision")
    )
