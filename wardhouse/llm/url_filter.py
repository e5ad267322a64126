"""URL allow/block filtering with native Spark operators, propagating blocks to aliases.

URLs are aliases if they normalise to the same value, or if redirects and canonical links connect
them transitively, in either direction. A URL that matches a rule always gets that rule's verdict,
so an explicit allow takes precedence over blocked aliases. Any other URL is blocked if a rule
blocks one of its aliases. Allows don't propagate; otherwise a blocked site could unblock its
mirrors by linking to an allowed site.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from wardhouse.llm.urls import (
    extract_host,
    lower_ascii,
    normalise_url,
    extract_path,
    resolve_url,
)
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import create_literal_df
from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, action string"

# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*+(?:url\s*=\s*)?["']?([^"']*)"""


def create_rules_df(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping like ``{"example.org/private/": BLOCK}``."""
    records = []
    for rule, action in actions.items():
        host, slash, rest = rule.partition("/")
        records.append({"host": host, "path": slash + rest, "action": action})
    return create_literal_df(spark, records, StructType.fromDDL(RULE_SCHEMA))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as ``source``/``target``.

    Relative targets are resolved against ``url``. Pages with no url or html produce no links.
    """
    tag = col("tag")
    is_canonical = tag.ilike("<link%") & _extract_attribute("rel").rlike(
        r"(?i)(?:^|\s)canonical(?:\s|$)"
    )
    is_refresh = tag.ilike("<meta%") & _extract_attribute("http-equiv").ilike("refresh")
    refresh_url = regexp_extract(
        _extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1
    )
    reference = when(is_canonical, _extract_attribute("href")).when(
        is_refresh, trim(refresh_url)
    )
    return (
        pages.filter("url IS NOT NULL")
        .select(
            "url",
            explode(regexp_extract_all("html", lit(_TAG_PATTERN), 1)).alias("tag"),
        )
        .filter(tag.rlike("(?i)canonical|refresh"))
        .select("url", replace(reference, lit("&amp;"), lit("&")).alias("reference"))
        .filter("reference != ''")
        .select("url", resolve_url(col("url"), col("reference")))
        .toDF("source", "target")
    )


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule``.

    ``rules`` follows ``RULE_SCHEMA``, and ``links`` has the ``source`` and ``target`` of each
    redirect or canonical link; both may be of any size. A rule matches its host and all subdomains
    by path prefix. ``rule`` is the longest match, with ties resolved in favour of allow. If no rule
    matches, ``inherited_rule`` is the lexicographically first rule that blocks an alias.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Links to or from
    such a URL are ignored, as are rules without a host or a valid action. A null rule path matches
    every path. Duplicate rows and rows with null ids each get a verdict. Other columns are ignored,
    and empty input returns no rows.
    """
    page_urls = materialise(
        pages.select("page_id", *_url_columns(col("url"))), "places"
    )
    endpoints = [
        struct(*_url_columns(col(name))).alias(name) for name in ("source", "target")
    ]
    edges = materialise(links.select(*endpoints), "links")
    components = connected_components(edges.select("source.page", "target.page")).toDF(
        "page", "root"
    )

    def with_component_root(urls: DataFrame) -> DataFrame:
        return lookup(urls, components, "page").withColumn(
            "root", coalesce("root", "page")
        )

    # Match rules against every known URL variant of a page, including its normalised form.
    raw_urls = page_urls.drop("page_id").union(
        edges.selectExpr("inline(array(source, target))")
    )
    page = col("page")
    url_variants = raw_urls.union(
        raw_urls.select(extract_host(page), extract_path(page), page)
    )
    rule_matches = materialise(_match_best_rules(url_variants, rules), "ruled")
    blocked = with_component_root(rule_matches.filter(col("action") == BLOCK)).groupBy(
        "root"
    )
    blocked = materialise(blocked.agg(F.min("rule").alias("blocking_rule")), "blocked")

    page_rules = lookup(
        with_component_root(page_urls),
        rule_matches,
        ["host", "path", "page"],
        like=page_urls,
    )
    inherited_rule = when(col("rule").isNull(), col("blocking_rule"))
    verdict = coalesce("action", when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK))
    return (
        lookup(materialise(page_rules, "judged"), blocked, "root")
        .withColumns({"verdict": verdict, "inherited_rule": inherited_rule})
        .select("page_id", "host", "path", "rule", "verdict", "inherited_rule")
    )


def _extract_attribute(name: str) -> Column:
    quoted = regexp_extract(
        "tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return btrim(quoted, lit("\"' \t\r\n"))


def _url_columns(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalise_url(url).alias("page"),
    ]


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matching URL with its highest-priority ``rule`` and ``action``.

    The join keys are the host suffix and the first path directory, so a host with many rules for
    different directories doesn't have every rule evaluated against every page.
    """
    path = coalesce("path", lit(""))
    top_directory = regexp_extract(path, "^/[^/]*/", 0)
    valid_rules = rules.filter(
        (col("host") != "") & col("action").isin(ALLOW, BLOCK)
    ).select(
        lower_ascii(col("host")).alias("domain"),
        top_directory.alias("folder"),
        path.alias("prefix"),
        "action",
    )
    valid_rules = materialise(valid_rules, "rules")
    max_depth = valid_rules.select(F.max(_labels("domain"))).first()[0] or 1
    depths = sequence(lit(1), least(_labels("host"), lit(max_depth)))
    keyed_urls = (
        urls.withColumn("depth", explode(depths))
        .withColumn("domain", expr("substring_index(host, '.', -depth)"))
        .withColumn("folder", explode(array_distinct(array(lit(""), top_directory))))
    )
    rule = concat("domain", "prefix").alias("rule")
    priority = struct(length(rule), col("action") == ALLOW, rule, "action")
    return (
        lookup(keyed_urls, valid_rules, ["domain", "folder"], "inner")
        .filter(col("path").startswith(col("prefix")))
        .groupBy("host", "path", "page")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "page", "best.rule", "best.action")
    )


def _labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
