"""Match URLs against allow and block rules from a short list or a table of any size.

Both matchers read ``host`` and ``path`` and add the best ``rule`` and its ``verdict`` (null if no
rule matches). The longest rule takes precedence; ties prefer the longer host, then ``block``.
"""

import uuid
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewire.llm.frames import salted_join
from tonewire.sources.storage import Scratch, materialize


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def match_list(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match ``rules`` by inlining them in the query plan; suitable for up to a few hundred rules."""
    host, path = F.col("host"), F.col("path")
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )

    def matches(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    def get_best_rule_field(field: str) -> Column:
        candidates = (
            F.when(matches(rule), getattr(rule, field)) for rule in ranked_rules
        )
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    return pages.withColumns(
        {"rule": get_best_rule_field("name"), "verdict": get_best_rule_field("verdict")}
    )


def match_table(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join pages to ``rules`` (``verdict``, ``host``, ``path``), with any number of rules per host.

    A null rule path is treated as empty. Rules with a null host or an unknown verdict are ignored,
    and the rest are deduplicated. Pages need a ``page_id``, used to salt the join on skewed URLs.
    """
    valid_rules = rules.filter(
        F.isnotnull("host") & F.col("verdict").isin("allow", "block")
    )
    rule_key = F.struct("host", F.coalesce("path", F.lit("")).alias("path")).alias(
        "rule"
    )
    rule_name = F.concat("rule.host", "rule.path")
    lengths = F.array(F.length(rule_name), F.length("rule.host"))
    priority = F.struct(lengths.alias("lengths"), "verdict", rule_name.alias("name"))
    address = F.struct("host", "path").alias("address")
    best_rule_col = f"best_{uuid.uuid4().hex}"
    with Scratch(pages.sparkSession) as scratch:
        verdicts = scratch.store(
            valid_rules.groupBy(rule_key).agg(F.max("verdict").alias("verdict"))
        )
        addresses = scratch.store(pages.select(address).distinct())
        candidates = scratch.store(
            _candidate_rule_keys(addresses, verdicts.select("rule.*"))
        )
        matches = salted_join(candidates, verdicts, "rule", "address")
        best_matches = materialize(
            matches.groupBy("address").agg(F.max(priority).alias(best_rule_col))
        )
    keyed_pages = pages.select(address, "page_id", F.struct("*").alias("page"))
    joined = salted_join(
        keyed_pages, best_matches, "address", "page_id", "left"
    ).select("page.*", best_rule_col)
    columns = {
        "rule": F.col(best_rule_col)["name"],
        "verdict": F.col(best_rule_col)["verdict"],
    }
    return joined.withColumns(columns).drop(best_rule_col)


def _candidate_rule_keys(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Build join keys per ``address``: each listed domain, with path prefixes of its rules' lengths."""
    host = F.col("address.host")
    path = F.col("address.path")
    (max_labels,) = rules.agg(F.max(_count_host_labels(F.col("host")))).first()
    # Negative depths count the labels from the end of the host.
    depths = F.sequence(
        F.lit(-1), -F.least(_count_host_labels(host), F.lit(max_labels or 1))
    )
    domains = F.transform(
        depths, lambda n: F.call_function("substring_index", host, F.lit("."), n)
    )
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    address_domains = addresses.withColumn("host", F.explode(domains))
    matched_domains = salted_join(address_domains, path_lengths, "host", "address")
    rule_keys = F.transform(
        F.filter("lengths", lambda length: length <= F.length(path)),
        lambda length: F.struct("host", F.left(path, length).alias("path")),
    )
    return matched_domains.select("address", F.explode(rule_keys).alias("rule"))


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1
