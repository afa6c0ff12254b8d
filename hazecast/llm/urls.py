"""Apply allow and block rules to URLs and propagate blocks to aliases with DataFrame operations."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.operators.components import connected_components
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched as a whole, so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page the verdict of its matching rule, or else derive one from its aliases.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest matching rule applies, and ties resolve to allow.

    URLs are aliases if a chain of canonical links, refresh tags or ``redirects`` (``source`` and
    ``target`` URLs) connects them, in any direction; scheme and fragment are ignored. A URL without
    a rule is blocked if an alias is, and allowed otherwise. An explicit allow takes precedence:
    that URL stays allowed and does not propagate blocks, so a blocked page cannot get a site
    blocked by linking to it.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    the first ``blocked_alias``. A null URL or one without ``://`` has an empty host and path, no
    rule and no aliases. Null or empty HTML has no links, and long HTML is never truncated. Ids may
    be null or duplicated, rows may repeat, any table may be empty, and other columns are ignored.
    Rules and redirects that contain a null are ignored.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = links.select(
        *(_parse_url(F.col(col_name)).alias(col_name) for col_name in links.columns)
    )
    links = materialize(
        links.filter("source.host != '' AND target.host != ''"), "alias_links"
    )

    parsed_pages = pages.select("page_id", _parse_url(F.col("url")).alias("address"))
    addresses = (
        parsed_pages.select("address")
        .union(links.select("source"))
        .union(links.select("target"))
    )
    rule_matches = materialize(
        _match_best_rules(addresses.distinct(), rules), "ruled_addresses"
    )
    joined = join_lookup(parsed_pages, rule_matches, ["address"], "left")
    joined = join_lookup(
        joined, _find_blocked_aliases(links, rule_matches), ["address"], "left"
    )
    blocked_alias = F.when(F.isnull("rule"), F.col("blocked_alias"))
    return joined.select(
        "page_id",
        "address.host",
        "address.path",
        "rule",
        F.coalesce(
            "verdict", F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and absolute ``target`` URL of each canonical link and refresh tag."""
    tags = F.explode_outer(
        F.regexp_extract_all("html", F.lit(_HEAD_TAGS_PATTERN))
    ).alias("tag")
    is_canonical = _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = F.lower(_extract_attribute("http-equiv")) == "refresh"
    refresh_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
    )
    reference = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh, refresh_url
    )
    reference = F.replace(F.trim(reference), F.lit("&amp;"), F.lit("&")).alias(
        "reference"
    )
    links = pages.select("url", tags).select("url", reference).filter("reference != ''")
    target = _resolve_url(F.col("url"), F.col("reference"))
    return links.select(
        F.col("url").alias("source"), target.alias("target")
    ).withColumn("target", _remove_dot_segments(F.col("target")))


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each address that has a match.

    Each address is joined on its parent domains, then on its path prefix at each length that those
    domains' rules use. This avoids a cross product for sites with many pages and many rules.
    """
    rules = rules.select(
        "verdict", _ascii_lower(F.col("host")).alias("domain"), "path"
    ).dropna()
    verdict = F.max(F.struct(F.col("verdict") == ALLOW, "verdict")).verdict.alias(
        "verdict"
    )
    rules = materialize(rules.groupBy("domain", "path").agg(verdict), "url_rules")
    lengths_by_domain = rules.groupBy("domain").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    lengths_by_domain = materialize(lengths_by_domain, "ruled_domains")
    max_depth = (
        lengths_by_domain.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    parent_domains = (
        F.substring_index("address.host", ".", -depth)
        for depth in range(1, max_depth + 1)
    )
    domains = addresses.filter("address.host != ''").withColumn(
        "domain", F.explode(F.array_distinct(F.array(*parent_domains)))
    )
    path_prefixes = (
        join_lookup(domains, lengths_by_domain, ["domain"])
        .select("address", "domain", F.explode("lengths").alias("length"))
        .filter(F.col("length") <= F.length("address.path"))
        .withColumn("path", F.left("address.path", "length"))
    )
    matches = join_lookup(path_prefixes, rules, ["domain", "path"])
    matches = matches.withColumn("rule", F.concat("domain", "path"))
    best = F.max(
        F.struct(F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict")
    )
    return matches.groupBy("address").agg(
        best.rule.alias("rule"), best.verdict.alias("verdict")
    )


def _find_blocked_aliases(links: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``address`` whose component has blocked URLs, with the first in sort order."""
    for col_name in links.columns:
        verdicts = rule_matches.select(F.col("address").alias(col_name), "verdict")
        links = join_lookup(links, verdicts, [col_name], "left")
        links = links.filter(~F.col("verdict").eqNullSafe(ALLOW)).drop("verdict")
    roots = connected_components(links)
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "address", "root"
    )
    blocked = join_lookup(members, rule_matches, ["address"]).filter(
        F.col("verdict") == BLOCK
    )
    first_alias = F.min(
        F.concat("address.host", "address.path", "address.query")
    ).alias("blocked_alias")
    blocked_components = materialize(
        blocked.groupBy("root").agg(first_alias), "blocked_components"
    )
    return materialize(
        join_lookup(members, blocked_components, ["root"]).drop("root"),
        "blocked_aliases",
    )


def _parse_url(url: Column) -> Column:
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative reference against the base URL."""

    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, f"(?s)^{pattern}", 0)

    origin = extract_prefix(r".*?://[^/?#]*")
    base_dir = F.regexp_extract(_parse_url(base).path, r"(?s)^(.*)/", 1)
    prefix = (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), extract_prefix(r".*?:(?=//)"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), extract_prefix(r"[^?#]*"))
        .when(reference.startswith("#"), extract_prefix(r"[^#]*"))
        .otherwise(F.concat(origin, base_dir, F.lit("/")))
    )
    return F.concat(prefix, reference)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        next_path = F.when(segment == "/.", path).otherwise(F.concat(path, segment))
        return F.when(segment == "/..", parent).otherwise(next_path)

    address = _parse_url(url)
    path = F.aggregate(
        F.regexp_extract_all(address.path, F.lit("/[^/]*"), 0), F.lit(""), apply_segment
    )
    return F.concat(
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), path, address.query
    )


def _extract_attribute(name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
    return F.concat(*(F.regexp_extract("tag", pattern, group) for group in (1, 2, 3)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
