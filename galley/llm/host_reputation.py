"""URL filtering by host reputation, estimated from labelled pages with empirical Bayes.

The model is hierarchical: a host's bad-page rate is distributed around that of its registered domain, the domain's
around that of its public suffix, and the suffix's around that of the whole corpus. Each level is a beta-binomial
whose dispersion is estimated from the data. Estimates for hosts with few labels shrink towards those of related
hosts, while estimates for hosts with many labels are dominated by their own data.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from galley.llm.urls import (
    ALLOW,
    BLOCK,
    COMMON_SUFFIXES,
    UrlRule,
    host_name,
    match_longest_rule,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from galley.operators.skew import join_lookup
from galley.session import materialize

# Bounds on dispersion (scatter), the intraclass correlation of outcomes within a host, domain or suffix.
# A prior has an effective sample size of 1 / dispersion - 1 pages.
_LEAST_SCATTER, _MOST_SCATTER = 0.001, 0.5
# Fallback for a level with no pair of labelled siblings.
_DEFAULT_DISPERSION = 0.1


def compute_host_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = COMMON_SUFFIXES
) -> DataFrame:
    """Return (name, labelled, bad, alpha, beta) per host: label counts and the beta posterior of its bad-page rate.

    `outcomes` has a host `name` and a boolean `is_bad`, which is null for unlabelled pages.

    Counts are aggregated bottom-up and discounted so that no single child, however large, dominates its parent.
    Priors are then propagated top-down, each excluding the child's own counts to avoid double counting.
    """
    name = col("name")
    nodes = outcomes.groupBy("name").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    levels = []
    for parent in (
        registered_domain(name, suffixes),
        public_suffix(name, suffixes),
        lit(""),
    ):
        children = materialize(nodes.withColumn("parent", parent))
        dispersion = estimate_dispersion(children)
        children = children.withColumn(
            "discount", 1 / (1 + greatest(col("labelled") - 1, lit(0)) * dispersion)
        )
        levels.append((children, dispersion))
        nodes = children.groupBy(col("parent").alias("name")).agg(
            expr("sum(discount * labelled) AS labelled"),
            expr("sum(discount * bad) AS bad"),
        )
    posteriors = nodes.selectExpr(
        "name", "1 + bad AS alpha", "1 + labelled - bad AS beta"
    )
    for children, dispersion in reversed(levels):
        posteriors = _update_posteriors(
            children,
            materialize(posteriors.selectExpr("name AS parent", "alpha", "beta")),
            dispersion,
        )
    return posteriors


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    num_stddevs: float = 2.0,
    suffixes: Collection[str] = COMMON_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
    outcome_col: str = "is_bad",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict`, and its host's `bad_share` and `bad_share_bound`.

    The longest matching rule determines the verdict. If no rule matches, a page is blocked when its host's lower
    credible bound, `num_stddevs` standard deviations below the posterior mean, exceeds `max_bad_share`. A negative
    `num_stddevs` uses an upper bound instead, so hosts need evidence of a low bad-page rate to be allowed.

    `outcome_col` is true for bad pages and null for unlabelled ones; with no labels at all, no host is credibly
    bad. Null and malformed URLs map to the empty host. Duplicate rows are counted and returned once per occurrence.
    Other columns are ignored. Outcomes are pre-aggregated within each task, and skewed hosts are split in the join.
    """
    parsed_df = materialize(
        pages.select(
            col(id_col).alias("id"),
            url_host(url_col).alias("host"),
            url_path(url_col).alias("path"),
            col(outcome_col).cast("boolean").alias("is_bad"),
        ).withColumn("name", host_name(col("host")))
    )
    concentration = col("alpha") + col("beta")
    mean = col("alpha") / concentration
    bound = greatest(
        mean - num_stddevs * sqrt(mean * (1 - mean) / (concentration + 1)), lit(0.0)
    )
    host_scores = compute_host_reputation(parsed_df, suffixes).select(
        "name", mean.alias("bad_share"), bound.alias("bad_share_bound")
    )
    rule = match_longest_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return join_lookup(parsed_df, materialize(host_scores), ["name"]).select(
        col("id").alias(id_col),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def estimate_dispersion(children: DataFrame) -> float:
    """Estimate overdispersion among siblings from (parent, labelled, bad) rows, using the ANOVA estimator.

    See Ridout, Demétrio and Firth, "Estimating Intraclass Correlation for Binary Data" (1999).
    """
    parent_stats = (
        children.filter("labelled > 0")
        .selectExpr("parent", "double(labelled) AS n", "double(bad) AS bad")
        .groupBy("parent")
        .agg(
            expr("sum(bad * bad / n) - pow(sum(bad), 2) / sum(n) AS between"),
            expr("count(*) - 1 AS between_freedom"),
            expr("sum(bad - bad * bad / n) AS within"),
            expr("sum(n - 1) AS within_freedom"),
            expr("sum(n) - sum(n * n) / sum(n) AS size"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, adjusted_size = parent_stats.agg(
        *map(F.sum, parent_stats.columns[1:])
    ).first()
    if not dof_between or dof_within < 1:
        return _DEFAULT_DISPERSION
    var_within = ss_within / dof_within
    var_between = max(ss_between - var_within * dof_between, 0) / adjusted_size
    return min(
        max(
            var_between / (var_between + var_within) if var_between else 0,
            _LEAST_SCATTER,
        ),
        _MOST_SCATTER,
    )


def _update_posteriors(
    children: DataFrame, parents: DataFrame, dispersion: float
) -> DataFrame:
    """Compute each child's posterior from its counts and its parent's leave-one-out posterior, widened by dispersion."""
    bad_count = col("bad")
    good_count = col("labelled") - col("bad")
    # Clamp so that rounding errors cannot make these negative when a child supplies all of its parent's counts.
    alpha = greatest(col("alpha") - col("discount") * bad_count, lit(1e-9))
    beta = greatest(col("beta") - col("discount") * good_count, lit(1e-9))
    # Dividing alpha and beta by this preserves the mean and adds the dispersion's variance to the parent's.
    scale = (1 + (alpha + beta) * dispersion) / (1 - dispersion)
    return join_lookup(children, parents, ["parent"]).select(
        "name",
        "labelled",
        "bad",
        (alpha / scale + bad_count).alias("alpha"),
        (beta / scale + good_count).alias("beta"),
    )
