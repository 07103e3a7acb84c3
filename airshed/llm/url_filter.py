"""Allow or block URLs based on rules and a domain blocklist, using a Bloom filter cascade instead of a join.

Each rule or blocklist entry is keyed by kind, host and path. A URL has one candidate key for each combination
of kind, host label count and path length found in the entries. The candidate keys of all URLs form the cascade's
universe, so membership tests on them are exact. The pages are not shuffled, and no Python runs on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.literals import typed_literal
from airshed.llm.bloom_cascade import BloomCascade
from airshed.llm.columns import ascii_lower
from airshed.session import materialize

ALLOW, BLOCK, DOMAIN = "allow", "block", "domain"

# A cascade with this many entries takes at most 16 MB, even for a universe of a trillion keys.
ENTRIES_PER_CASCADE = 4_000_000


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _entry_key(kind: Column, host: Column, path: Column) -> Column:
    return F.concat_ws("#", kind, host, path)


def _build_rule_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(
        F.concat_ws(" ", F.lit("a rule's verdict is allow or block, not"), "verdict")
    )
    kind = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    rule_entries = rules.select(
        kind, ascii_lower("host"), F.coalesce("path", F.lit(""))
    )
    domain_entries = blocked_domains.select(
        F.lit(DOMAIN), ascii_lower("domain"), F.lit("")
    )
    return (
        rule_entries.union(domain_entries)
        .toDF("kind", "host", "path")
        .filter(F.col("host") != "")
    )


def _candidate_entries(entries: DataFrame) -> Column:
    """Build a candidate from a row's ``host`` and ``path`` for each (kind, label count, path length) in ``entries``."""
    label_count = F.size(F.split("host", r"\.")).alias("labels")
    shapes = (
        entries.select("kind", label_count, F.length("path").alias("length"))
        .distinct()
        .collect()
    )
    shapes = typed_literal(
        [shape.asDict() for shape in shapes],
        "array<struct<kind: string, labels: int, length: int>>",
    )
    # Strip userinfo, port and trailing dot so they cannot be used to bypass the domain blocklist.
    domain = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")

    def build_candidate(shape: Column) -> Column:
        host = F.when(shape["kind"] == DOMAIN, domain).otherwise(F.col("host"))
        return F.struct(
            shape["kind"].alias("kind"),
            F.call_function(
                "substring_index", host, F.lit("."), -shape["labels"]
            ).alias("host"),
            F.left("path", shape["length"]).alias("path"),
        )

    return F.transform(
        F.filter(shapes, lambda shape: shape["length"] <= F.length("path")),
        build_candidate,
    )


def _entry_precedence(entry: Column) -> Column:
    """Build a sort key for an entry. Larger keys take precedence."""
    rule = F.when(entry["kind"] != DOMAIN, F.concat(entry["host"], entry["path"]))
    return F.struct(
        F.length(rule).alias("length"),
        F.length(entry["host"]).alias("host_length"),
        (entry["kind"] != ALLOW).alias("blocks"),
        rule.alias("rule"),
    )


def _best_matching_entry(urls: DataFrame, n_urls: int, entries: DataFrame) -> Column:
    def to_key(entry: Column) -> Column:
        return _entry_key(entry["kind"], entry["host"], entry["path"])

    candidates = _candidate_entries(entries)
    universe = urls.select(F.explode(F.transform(candidates, to_key)).alias("key"))
    cascade = BloomCascade.build(
        entries.select(to_key(F.struct("*")).alias("key")), universe, n_urls
    )
    return F.array_max(
        F.transform(
            F.filter(candidates, lambda entry: cascade.contains(to_key(entry))),
            _entry_precedence,
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    entries_per_cascade: int = ENTRIES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` (allow or block) for each ``url``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix.
    The longest match takes precedence; ties go to the longer host, then to block. If no rule matches,
    ``rule`` is null and the URL is blocked if it belongs to one of ``blocked_domains`` (``domain``).

    Null, empty and malformed URLs get an empty host and path and are allowed. Entries without a host are
    ignored, and a rule without a path covers its entire host. Duplicate rows are preserved, and the four output
    columns overwrite any existing ones. More than ``entries_per_cascade`` entries are applied in multiple passes.
    ``pages`` is scanned more than once and must not change between scans.
    """
    entries = _build_rule_entries(rules, blocked_domains)
    n_urls = pages.count()
    n_passes = max(math.ceil(entries.count() / entries_per_cascade), 1)
    classified = pages.withColumns(
        {"host": url_host("url"), "path": url_path("url"), "rule": F.lit(None)}
    )
    for pass_index in range(n_passes):
        classified = materialize(classified) if pass_index else classified
        pass_entries = entries.filter(
            F.pmod(F.xxhash64("host", "path"), F.lit(n_passes)) == pass_index
        )
        classified = classified.withColumn(
            "rule",
            F.greatest("rule", _best_matching_entry(classified, n_urls, pass_entries)),
        )
    verdict = F.when(F.col("rule.blocks"), BLOCK).otherwise(ALLOW)
    return classified.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})
