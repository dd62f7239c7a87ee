"""Named data quality rules. A rule is a SQL predicate, and a row fails it when it is false or null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from galley.session import create_literal_df

Rules = Mapping[str, str]

_ROWS = "_rows"


def column_rules(**conditions: str) -> dict[str, str]:
    """Build one rule per column, named `valid_<column>`, from conditions such as `quantity="> 0"`."""
    return {
        f"valid_{column}": f"{column} {condition}"
        for column, condition in conditions.items()
    }


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes every rule."""
    return expr(f"({_conjunction(rules)}) IS TRUE")


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Filter a batch or streaming DataFrame to the rows that pass every rule."""
    return df.filter(_conjunction(rules))


def failed_rules(rules: Rules) -> Column:
    """Return an array of the names of the rules that a row fails, in alphabetical order."""
    failures = (
        when(expr(f"({rules[name]}) IS NOT TRUE"), name) for name in sorted(rules)
    )
    return array_compact(array(*failures))


def expectation_report(
    df: DataFrame,
    datasets: Mapping[str, Rules],
    scopes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the rows that pass and fail each rule independently, for one or more named rule sets, in a single pass.

    `scopes` optionally restricts a rule set to the rows that match a SQL condition.
    """

    def count_rule_results(dataset: str, rule: str, predicate: str) -> Column:
        scope = (scopes or {}).get(dataset, "true")
        return struct(
            lit(dataset).alias("dataset"),
            lit(rule).alias("rule"),
            expr(f"count_if(({scope}) AND ({predicate})) AS passed"),
            expr(f"count_if(({scope}) AND ({predicate}) IS NOT TRUE) AS failed"),
        )

    rule_counts = (
        count_rule_results(dataset, *rule)
        for dataset, rules in datasets.items()
        for rule in rules.items()
    )
    return df.select(array(*rule_counts).alias("counts")).select(inline("counts"))


class RuleMonitor:
    """Collects pass and fail counts as observed metrics during the write that consumes `valid_rows`."""

    def __init__(self, df: DataFrame, rules: Rules):
        self._rules = rules
        self._observation = Observation()
        pass_counts = (
            count_if(expr(predicate)).alias(name) for name, predicate in rules.items()
        )
        self.valid_rows = expect_or_drop(
            df.observe(self._observation, count("*").alias(_ROWS), *pass_counts), rules
        )

    def report(self) -> DataFrame:
        """Return the passed and failed row counts per rule. Call this after `valid_rows` has been written."""
        counts = self._observation.get
        rows = [
            (name, counts[name], counts[_ROWS] - counts[name]) for name in self._rules
        ]
        return create_literal_df(
            self.valid_rows.sparkSession,
            rows,
            "rule string, passed bigint, failed bigint",
        )


def _conjunction(rules: Rules) -> str:
    return " AND ".join(f"({predicate})" for predicate in rules.values()) or "true"
