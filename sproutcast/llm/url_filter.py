"""Classify URLs with explicit allow/block rules, falling back to host reputation when no rule matches.

Reputation is estimated with empirical Bayes. A host's bad-page rate has a beta prior centred on the estimate for its
registered domain, which in turn shrinks towards its suffix, and the suffix towards the global rate. Each level's prior
strength reflects how similar its groups are in the labelled data. A host is blocked only if the lower credible
bound of its rate exceeds the threshold: a few bad pages are not enough in a good domain, while an unseen host in a
bad domain is blocked immediately.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutcast.llm.documents import lower_ascii
from sproutcast.llm.staging import materialize
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.runtime.shipping import ship_library

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.ke",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
    ),
    *(
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

HOST_LEVELS = ("suffix", "domain", "site")

# Prior strength as a pseudo-count of pages: the minimum, the default when labels are insufficient, and the maximum.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 200.0

_GRID_POINTS = 256
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def _add_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``HOST_LEVELS`` columns. ``site`` omits userinfo, port and trailing dot; an IP address is its own domain."""
    site = F.col("site")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_suffix_labels = F.when(
            F.substring_index(site, ".", -n_labels).isin(*suffixes), n_labels
        ).otherwise(n_suffix_labels)
    is_ip_address = site.rlike(r"^[0-9.]+$|^\[")

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                take_last_labels(n_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                take_last_labels(n_suffix_labels)
            ),
        }
    )


def estimate_prior_strength(
    group_counts: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the beta prior's ``alpha + beta`` from per-group ``n_bad`` and ``n_pages`` by the method of moments.

    The estimate is the within-group variance divided by the variance of true rates between groups with the same parent.
    """
    parent_stats = group_counts.groupBy(*parent_cols).agg(
        F.expr("sum(n_bad * (1 - n_bad / n_pages)) AS within"),
        F.expr("sum(n_pages - 1) AS within_degrees"),
        F.expr(
            "sum(n_bad * (n_bad / n_pages)) - pow(sum(n_bad), 2) / sum(n_pages) AS among"
        ),
        F.expr("count(*) - 1 AS among_degrees"),
        F.expr("sum(n_pages) - sum(pow(n_pages, 2)) / sum(n_pages) AS exposure"),
    )
    totals = parent_stats.drop(*parent_cols).groupBy().sum().first()
    ss_within, dof_within, ss_between, dof_between, exposure = totals
    if not dof_within or not dof_between:
        return DEFAULT_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / exposure
    return (
        max(var_within / var_between, WEAKEST_PRIOR)
        if var_between * STRONGEST_PRIOR > var_within
        else STRONGEST_PRIOR
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute each beta distribution's quantile at ``probability`` by numerical integration over the log-odds.

    The grid is finest at the mode and coarsens exponentially, so it handles both sharp peaks and very long tails.
    """
    scale = np.minimum(np.sqrt(1 / alpha + 1 / beta), 1)
    grid = np.linspace(
        -np.arcsinh(8 + 25 / alpha / scale),
        np.arcsinh(8 + 25 / beta / scale),
        _GRID_POINTS,
    )
    log_odds = np.log(alpha / beta) + scale * np.sinh(grid)
    midpoints = (log_odds[1:] + log_odds[:-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=0)) * np.diff(log_odds, axis=0)
    excess_mass = masses.cumsum(axis=0) - probability * masses.sum(axis=0)
    cell = (excess_mass >= 0).argmax(axis=0), np.arange(len(alpha))
    quantile_log_odds = (
        log_odds[1:][cell]
        - np.diff(log_odds, axis=0)[cell] * excess_mass[cell] / masses[cell]
    )
    return np.exp(-np.logaddexp(0, -quantile_log_odds))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a beta-distributed variable exceeds with probability ``confidence``."""

    @F.arrow_udf("double")
    def lower_bound(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        shape_params = (
            np.maximum(param.to_numpy(zero_copy_only=False), 1e-12)
            for param in (alphas, betas)
        )
        return pa.array(beta_quantile(*shape_params, 1 - confidence))

    return lower_bound(alpha, beta)


def compute_host_reputation(
    hosts: DataFrame,
    labelled_urls: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each distinct ``host`` with its label counts ``n_pages`` and ``n_bad``, its posterior mean
    ``bad_rate`` and that rate's lower credible bound ``bad_rate_bound``.

    ``labelled_urls`` has a ``url`` and a boolean ``bad`` column. Duplicate rows are all counted; rows missing a
    host or label are ignored. A host with no labelled pages inherits from the nearest parent level that has some.
    """
    ship_library(hosts.sparkSession)
    labelled_hosts = labelled_urls.select(
        url_host(F.col("url")).alias("host"), F.col("bad").cast("boolean")
    )
    grouped_by_host = labelled_hosts.where("host != '' AND bad IS NOT NULL").groupBy(
        "host"
    )
    host_counts = grouped_by_host.agg(
        F.count("*").alias("n_pages"), F.count_if("bad").alias("n_bad")
    )
    host_counts = materialize(_add_host_levels(host_counts, suffixes), "host-outcomes")
    n_pages, n_bad = host_counts.agg(F.sum("n_pages"), F.sum("n_bad")).first()

    scored_hosts = _add_host_levels(hosts.select("host").distinct(), suffixes)
    scored_hosts = materialize(
        scored_hosts.withColumn(
            "bad_rate", F.lit(((n_bad or 0) + 0.5) / ((n_pages or 0) + 1))
        ),
        "hosts",
    )
    for depth, level in enumerate(HOST_LEVELS):
        keys = HOST_LEVELS[: depth + 1]
        level_counts = host_counts.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("n_pages", "n_bad"))
        )
        counts_table = LookupTable.stored(
            materialize(level_counts, f"{level}-outcomes")
        )
        prior_strength = estimate_prior_strength(counts_table.rows, HOST_LEVELS[:depth])
        counts_lookup = counts_table.lookup(
            {name: F.col(name) for name in keys},
            {"n_pages": "n_pages", "n_bad": "n_bad"},
        )
        scored_hosts = join_lookups(
            scored_hosts.drop("n_pages", "n_bad"), [counts_lookup], ["host"]
        ).fillna(0, ["n_pages", "n_bad"])
        posterior_strength = prior_strength + F.col("n_pages")
        scored_hosts = scored_hosts.withColumn(
            "bad_rate",
            (prior_strength * F.col("bad_rate") + F.col("n_bad")) / posterior_strength,
        )
    lower_bound = beta_lower_bound(
        posterior_strength * F.col("bad_rate"),
        posterior_strength * (1 - F.col("bad_rate")),
        confidence,
    )
    return scored_hosts.select(
        "host", "n_pages", "n_bad", "bad_rate", lower_bound.alias("bad_rate_bound")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching each row's ``host`` and ``path``. Block rules take precedence on ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for every row of ``pages``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the page is blocked if its
    host's ``bad_rate_bound`` exceeds ``max_bad_rate``. A URL that is null or lacks ``://`` has an empty host and path,
    and is allowed. Duplicate rows get the same verdict, empty input returns no rows, and other columns are ignored.
    """
    parsed_urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    reputation = LookupTable.stored(
        materialize(
            compute_host_reputation(parsed_urls, labelled_urls, confidence, suffixes),
            "reputation",
        )
    )
    metric_cols = reputation.rows.columns[1:]
    scored_pages = join_lookups(
        parsed_urls,
        [
            reputation.lookup(
                {"host": F.col("host")}, dict(zip(metric_cols, metric_cols))
            )
        ],
        ["page_id"],
    )
    exceeds_threshold = (F.col("host") != "") & (F.col("bad_rate_bound") > max_bad_rate)
    verdict = F.coalesce(
        "rule.verdict", F.when(exceeds_threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_pages.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        *metric_cols,
    )
