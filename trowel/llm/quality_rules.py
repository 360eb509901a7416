"""Rule-based quality filtering at both the document and the host level.

Fatal rules reject a document outright. Other rules are weak signals for a single document (code listings have many
symbols, lyrics repeat lines) but strong signals for a host that fails them consistently. Failures are counted by host
and rule. Raw rates are noisy for small hosts, so every rate is shrunk towards a beta prior fitted across all hosts
(the moment estimator of Kleinman, "Proportions with Extraneous Variance", 1973). The host-level decisions are then
joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
    var_samp,
    xxhash64,
)

from trowel.functions.expressions import literal, aliased_columns
from trowel.llm.cluster import literal_table, skew_join, per_text, stored
from trowel.llm.word_statistics import WORD_STATISTICS, word_statistics
from trowel.operators.reshape import derive, explode_variants


class Rule(NamedTuple):
    """A quality rule that a document fails if ``condition``, a SQL predicate over ``WORD_STATISTICS``, is true."""

    name: str
    condition: str
    is_fatal: bool = False
    max_host_rate: float = 0.5


# The thresholds for length, word length, symbols and lines come from Rae et al., "Scaling Language Models" (2021).
RULES = (
    Rule("short", "n_words < 50", is_fatal=True, max_host_rate=0.8),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words", is_fatal=True),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1000.0)
# A host is flagged only if its rate exceeds the prior mean by this many posterior standard deviations.
CREDIBLE_DEVIATIONS = 2

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


class BetaPrior(NamedTuple):
    """A beta prior over host failure rates, parameterized by ``mean`` and ``strength`` (alpha + beta)."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float | None, sampling_noise: float
    ) -> BetaPrior:
        """Fit a prior to the mean and variance of raw rates, correcting for ``sampling_noise`` (mean of 1 / documents)."""
        min_strength, max_strength = PRIOR_STRENGTH
        if not variance or sampling_noise >= 1:
            return cls(mean, max_strength)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        return cls(
            mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
        )


def extract_host(url_col: Column | str) -> Column:
    """Extract the lowercase host from a URL or hostname, without user, port or a leading "www."; null if absent."""
    return nullif(regexp_extract(lower(trim(url_col)), _HOST_PATTERN, 1), lit(""))


def apply_rules(
    docs: DataFrame, url_col: str = "source", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the ``check_documents`` results and filter decisions for ``docs`` (``doc_id``, ``text``, ``url_col``).

    ``host_rules`` lists the rules for which ``host_rates`` flags the document's host. ``kept`` is true if that list is
    empty and the document fails no fatal rule. Documents without a host skip the host-level check. Duplicate rows and
    null or duplicate ids are preserved, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    rule_results = stored(check_documents(docs, url_col, rules))
    return _with_filter_decisions(rule_results, rules).drop("digest")


def drop_rule_failures(
    docs: DataFrame, url_col: str = "source", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_rules`` marks as ``kept``, preserving all columns."""
    rule_results = stored(check_documents(docs, url_col, rules))
    rejected_keys = (
        _with_filter_decisions(rule_results, rules)
        .filter("NOT kept")
        .select(struct("doc_id", "digest", "host").alias("key"))
    )
    join_key = struct(
        col("doc_id").cast("long"), xxhash64("text"), extract_host(url_col)
    ).cast(rejected_keys.schema["key"].dataType)
    keyed_docs = docs.select(struct("*").alias("row"), join_key.alias("key"))
    return keyed_docs.join(stored(rejected_keys.distinct()), "key", "left_anti").select(
        "row.*"
    )


def check_documents(
    docs: DataFrame, url_col: str = "source", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Evaluate ``rules`` per row, returning ``doc_id``, ``host``, the full text's ``digest`` and ``WORD_STATISTICS``,
    the names of the ``failed_rules``, and whether any is fatal (``base_failed``). Null text is treated as empty.
    """
    schema = ", ".join(f"{name} long" for name in WORD_STATISTICS)
    doc_stats = docs.select(
        col("doc_id").cast("long"),
        extract_host(url_col).alias("host"),
        xxhash64("text").alias("digest"),
        per_text(docs.sparkSession, word_statistics, schema).alias("statistics"),
    )
    failures_sql = ", ".join(
        f"IF({rule.condition}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return derive(
        doc_stats.select("doc_id", "host", "digest", "statistics.*"),
        failed_rules=f"array_compact(array({failures_sql}))",
        base_failed=" OR ".join(
            f"({rule.condition}) <=> TRUE" for rule in rules if rule.is_fatal
        )
        or "FALSE",
    )


def host_rates(rule_results: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute failure rates per ``host`` and ``rule``.

    Returns the counts of rows (``n_docs``), distinct texts (``n_texts``) and distinct failing texts (``failed``), plus
    ``raw_rate``, ``prior_mean``, ``prior_strength``, ``shrunk_rate`` and ``is_habitual``.

    Texts are deduplicated per host because duplicates are not independent evidence. ``is_habitual`` is true if the
    shrunk rate exceeds the rule's threshold and is also credibly above the prior mean, since a rule that nearly every
    host fails does not distinguish between hosts.
    """
    rule_names = [literal(rule.name) for rule in rules]
    failure_aggs = {
        f"failed_{i}": f"count_if(array_contains(failed_rules, {name}))"
        for i, name in enumerate(rule_names)
    }
    host_counts = (
        rule_results.filter("host IS NOT NULL")
        .groupBy("host", "digest", "failed_rules")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("host")
        .agg(*aliased_columns(n_docs="sum(copies)", n_texts="count(*)", **failure_aggs))
    )
    rule_variants = [
        {"rule": name, "failed": column}
        for name, column in zip(rule_names, failure_aggs)
    ]
    raw_rates = derive(
        explode_variants(
            stored(host_counts), ["host", "n_docs", "n_texts"], rule_variants
        ),
        raw_rate="failed / n_texts",
    )

    moments = raw_rates.groupBy("rule").agg(
        avg("raw_rate"), var_samp("raw_rate"), expr("avg(1 / n_texts)")
    )
    max_rates = {rule.name: rule.max_host_rate for rule in rules}
    priors = [
        {
            "rule": rule,
            "max_rate": max_rates[rule],
            "prior": BetaPrior.from_moments(*rule_moments)._asdict(),
        }
        for rule, *rule_moments in moments.collect()
    ]
    schema = "rule string, max_rate double, prior struct<mean double, strength double>"
    posterior_stddev = (
        "sqrt(shrunk_rate * (1 - shrunk_rate) / (n_texts + prior_strength + 1))"
    )
    return derive(
        raw_rates.join(
            broadcast(literal_table(rule_results.sparkSession, priors, schema)), "rule"
        ),
        prior_mean="prior.mean",
        prior_strength="prior.strength",
        shrunk_rate="(failed + prior_mean * prior_strength) / (n_texts + prior_strength)",
        is_habitual=f"shrunk_rate > greatest(max_rate, prior_mean + {CREDIBLE_DEVIATIONS} * {posterior_stddev})",
    ).drop("prior", "max_rate")


def _with_filter_decisions(rule_results: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    host_violations = host_rates(rule_results, rules).filter("is_habitual")
    blocked_hosts = stored(
        host_violations.groupBy("host", "n_docs").agg(
            *aliased_columns(host_rules="array_sort(collect_list(rule))")
        )
    )
    return skew_join(
        rule_results, blocked_hosts, "host", "n_docs", spread="doc_id"
    ).select(
        *rule_results.columns,
        *aliased_columns(
            kept="NOT base_failed AND host_rules IS NULL",
            host_rules="coalesce(host_rules, array())",
        ),
    )
