"""Allow or block web pages by site rules and a URL blocklist, using only built-in functions.

The small rule set compiles to a single expression. The blocklist can be any size: a blocked Bloom
filter of its canonical URLs rules out most pages without a shuffle, and only candidate matches go
through an exact hash join, which removes the false positives.
"""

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
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from creditloom.llm.bloom import MAX_BLOCKS, BlockedBloom
from creditloom.llm.columns import with_struct_fields
from creditloom.operators.lookup import salted_join
from creditloom.sources.scratch import stored

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on a lowercase ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The display name used in results, such as ``example.com/de/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the part between ``://`` and the path, lowercasing ASCII letters only."""
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, fragment, tracking parameters and
    redundant slashes and dots. The remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed`` to every page.

    ``pages`` has ``page_id`` and ``url``. ``blocklist`` has a ``url`` column, which may contain
    duplicate or non-canonical URLs. The longest matching rule takes precedence, with ties going to
    the block rule. If no rule matches, blocklisted pages are blocked and all others are allowed.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. All rows are
    preserved, including duplicates, and existing columns with the same names are overwritten.
    ``max_blocks`` caps the size of the broadcast Bloom filter and does not affect the result.
    """
    blocked_urls = (
        blocklist.select(canonicalize_url(col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = stored(blocked_urls, "listed-urls")
    canonical_df = pages.withColumn("canonical", canonicalize_url(col("url"))).drop(
        "listed"
    )
    bloom = BlockedBloom.of(blocked_urls, "canonical", max_blocks)
    candidate_df, unmatched_df = bloom.split(canonical_df, "canonical")
    joined_df = salted_join(
        candidate_df.select("canonical", struct("*").alias("page")),
        blocked_urls.withColumn("found", lit(True)),
        ["canonical"],
        spread_by="page.page_id",
        strategy="shuffle_hash",
    ).select("page.*", col("found").isNotNull().alias("listed"))

    flagged_df = joined_df.union(unmatched_df.withColumn("listed", lit(False)))
    parsed_df = flagged_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return with_struct_fields(parsed_df, _evaluate_rules(rules))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PATTERN, group)


def _evaluate_rules(rules: Sequence[SiteRule]) -> Column:
    def build_result(rule_name: str | None, verdict: str) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), lit(verdict).alias("verdict")
        )

    def matches_rule(rule: SiteRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        return host_matches & col("path").startswith(rule.path)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    return coalesce(
        *(
            when(matches_rule(rule), build_result(rule.name, rule.verdict))
            for rule in ranked
        ),
        when(col("listed"), build_result(None, BLOCK)),
        build_result(None, ALLOW),
    )
