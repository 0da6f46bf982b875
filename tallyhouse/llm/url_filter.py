"""A URL filter that follows redirects and canonical links, using only DataFrame operations.

Rules match URLs by host and path. URLs connected by a redirect or canonical link are aliases of the same resource,
and a block is propagated to all of them using connected components. A URL explicitly allowed by a rule stays allowed
regardless of its aliases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.urls import (
    ascii_lower,
    extract_alias_urls,
    extract_base_href,
    extract_head_tags,
    resolve_url,
    url_host,
    url_identity,
    url_path,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_skewed
from tallyhouse.session import materialize

ALLOW, BLOCK = "allow", "block"


class _UrlRules:
    """A table of (host, path, verdict) rules. Lookups join on host suffix, so they scale to any number of rules."""

    def __init__(self, rules: DataFrame):
        valid_rules = rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        )
        suffix = ascii_lower("host")
        prefix = F.coalesce("path", F.lit(""))
        rule = F.concat(suffix, prefix)
        precedence = [
            F.length(rule).alias("length"),
            (F.col("verdict") == ALLOW).alias("allows"),
        ]
        match = F.struct(*precedence, rule.alias("rule"), "verdict")
        self._table = valid_rules.select(
            suffix.alias("suffix"), prefix.alias("prefix"), match.alias("match")
        )
        self._most_labels = (
            self._table.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows and add the best matching ``rule`` and ``verdict`` for their ``url``, or nulls if none."""
        suffixes = F.array(
            *(
                F.substring_index("host", ".", -n_labels)
                for n_labels in range(1, self._most_labels + 1)
            )
        )
        exploded = df.withColumn("host", url_host("url")).withColumn(
            "suffix", F.explode(F.array_distinct(suffixes))
        )
        candidates = join_skewed(
            exploded, self._table, ["suffix"], spread_by=df.columns
        )
        best = F.max(
            F.when(url_path("url").startswith(F.col("prefix")), F.col("match"))
        )
        return (
            candidates.groupBy(*df.columns)
            .agg(best.alias("best"))
            .select(*df.columns, "best.rule", "best.verdict")
        )


def alias_edges(pages: DataFrame) -> DataFrame:
    """Return a (url, target) edge for each canonical link and meta refresh redirect in the pages' ``html``."""
    page_tags = pages.select("url", extract_head_tags("html").alias("tags")).withColumn(
        "base", extract_base_href("tags")
    )
    references = page_tags.select(
        "url", "base", F.explode(extract_alias_urls("tags")).alias("reference")
    )
    with_base = references.withColumn(
        "base", F.coalesce(resolve_url(F.col("url"), F.col("base")), "url")
    )
    return with_base.select(
        "url", resolve_url(F.col("base"), F.col("reference")).alias("target")
    )


def _propagate_blocks_to_aliases(edges: DataFrame, rules: _UrlRules) -> DataFrame:
    """Return (identity, blocked_alias) for every URL in a connected component that contains a blocked URL."""
    # Materialize so the target isn't resolved again for each part of its identity and each filter on it.
    normalized_edges = materialize(edges).select(
        url_identity("url"), url_identity("target")
    )
    components = connected_components(normalized_edges).toDF("url", "root")
    members = materialize(
        rules.apply(components.union(components.select("root", "root")))
    )
    blocked = (
        members.filter(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("url").alias("cause"))
    )
    aliases = join_skewed(
        members.select("url", "root"), blocked, ["root"], spread_by=["url"], how="inner"
    )
    return aliases.select(
        F.col("url").alias("identity"),
        F.regexp_replace("cause", "^://", "").alias("blocked_alias"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify pages (page_id, url, html), returning page_id, url, host, path, rule, verdict and ``blocked_alias``.

    A rule (host, path, verdict) matches its host and all subdomains by path prefix. The longest rule takes precedence,
    and allow rules win ties. A page with no matching rule is blocked if a rule blocks any of its aliases, crawled or
    not; ``blocked_alias`` then holds the first such alias in sort order. All other pages are allowed.
    ``redirects`` adds (url, target) edges that don't appear in the HTML, such as HTTP redirects.

    A null or malformed url has an empty host and path, has no aliases, and is allowed. Null html yields no edges; long
    html is not truncated. Rules with a null host or an unknown verdict are ignored, and a null path matches every path.
    Pages are deduplicated on (page_id, url), other columns are ignored, and empty input gives empty output.
    """
    rule_table = _UrlRules(rules)
    edges = alias_edges(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    verdicts = rule_table.apply(pages.select("page_id", "url")).withColumn(
        "identity", url_identity("url")
    )
    joined = join_skewed(
        verdicts,
        _propagate_blocks_to_aliases(edges, rule_table),
        ["identity"],
        spread_by=["page_id"],
    )
    inherited_block = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return joined.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )
