"""Allow or block pages by URL, using only Spark SQL.

A small set of host and path rules takes precedence. Any other page is blocked if its canonical URL
is on a blocklist, which may be as large as the crawl. A blocked Bloom filter built from the
blocklist rules out nearly all unlisted pages map-side. Only the candidate matches are shuffled,
into an exact hash join that removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bloom import MAX_BYTES, BlockedBloomFilter
from shelfwise.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z_]*|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase ``host``, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule must {ALLOW} or {BLOCK} a host: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to ``pages``.

    Both inputs need a ``url`` column. The longest matching rule determines the verdict, and block
    rules win ties. If no rule matches, a page is blocked if it is on the blocklist.

    A null URL or one without ``://`` has an empty host and path and no canonical form. It is
    allowed in ``pages`` and ignored in ``blocklist``. Duplicate pages are preserved, and blocklist
    entries are deduplicated. Existing columns with the output names are overwritten, and either
    input may be empty.
    """
    url = F.col("url").cast("string")
    entries = materialize(
        blocklist.select(canonical_url(url).alias("entry")).dropna().distinct()
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    bloom = BlockedBloomFilter(entries, max_bytes=max_filter_bytes)
    probed = bloom.probe(parsed, "canonical_url", "listed")
    # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by hot URLs.
    verified = (
        probed.filter("listed")
        .join(entries.hint("shuffle_hash"), F.expr("canonical_url = entry"), "left")
        .select(*parsed.columns, F.expr("entry IS NOT NULL AS listed"))
    )
    rule = _match_longest_rule(rules)
    new_columns = {
        name: F.col(name) for name in ("host", "path", "canonical_url", "listed")
    } | {
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(F.col("listed"), BLOCK), F.lit(ALLOW)
        ),
    }
    page = F.col("page")
    for name, value in new_columns.items():
        page = page.withField(name, value)
    return (
        probed.filter("NOT listed")
        .union(verified)
        .select(page.alias("page"))
        .select("page.*")
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, the host's trailing dot, ports 80 and 443, empty
    and dot segments of the path, tracking parameters and the fragment. Sorts the query parameters.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = url_path(url)
    raw_segments = F.filter(F.split(path, "/"), lambda step: ~step.isin("", "."))
    resolved = F.aggregate(
        raw_segments, F.array().cast("array<string>"), _resolve_path_segment
    )
    segments = F.when(path.contains("/.."), resolved).otherwise(raw_segments)
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    path_and_query = F.concat_ws("?", F.array_join(segments, "/"), query)
    return F.concat(F.nullif(host, F.lit("")), F.lit("/"), path_and_query)


def _resolve_path_segment(segments: Column, step: Column) -> Column:
    parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return F.when(step == "..", parent).otherwise(F.array_append(segments, step))


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))
