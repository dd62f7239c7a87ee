"""Audit ledger of refresh runs, with counts of rule failures, dropped rows and changed profiles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from galley.operators.expectations import expectation_report, passes_rules
from galley.plans.facts import FACT_RULES
from galley.session import empty_like, create_literal_df
from galley.sources.sinks import foreach_batch, create_batch_table, write_batch
from galley.sources.warehouse import Table, Warehouse

# Name of the measure that counts rows failing any of their fact table's rules.
DROPPED = "dropped"

_LEDGER_ENTRY_SCHEMA = (
    "run_no int, dataset string, measure string, hit_rows bigint, total_rows bigint"
)
_PROFILE_CHANGE_SCHEMA = "customer_id string, is_new boolean, run_no int"


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the matching (`hit_rows`) and total row counts for each completed refresh, `dataset` and `measure`.

    Fact tables have one measure per rule, counting failures, plus `dropped`. These cover the rows first ingested by
    that run. Profiles have the measures `added` and `altered`, out of all profiles stored at the time.
    """
    return warehouse.staging.table("refresh_ledger").read()


class LedgerRun:
    """The ledger entry for the current refresh. An interrupted run has no entry, so its retry reuses the run number."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.staging = warehouse.staging
        self.ledger, self.profile_changes = map(
            self.staging.table, ("refresh_ledger", "profile_changes")
        )
        self.ledger.create_if_absent(
            create_literal_df(self.spark, [], _LEDGER_ENTRY_SCHEMA).schema, ["run_no"]
        )
        self.profile_changes.create_if_absent(
            create_literal_df(self.spark, [], _PROFILE_CHANGE_SCHEMA).schema
        )
        self.run_no = 1 + max(map(int, self.ledger.partition_values()), default=0)

    def count_failures(self, fact_name: str, candidates: DataFrame) -> DataStreamWriter:
        """Write pass and fail counts per rule for each micro-batch of the fact table's unfiltered input."""
        rules = FACT_RULES[fact_name]
        counts_table = self._rule_counts(fact_name)
        checks = [
            *(expr(rule).alias(name) for name, rule in rules.items()),
            (~passes_rules(rules)).alias(DROPPED),
        ]
        rule_results = candidates.select(*checks)
        measures = {
            fact_name: {name: name for name in rules} | {DROPPED: f"NOT {DROPPED}"}
        }
        create_batch_table(
            counts_table, expectation_report(empty_like(rule_results), measures)
        )

        def write_counts(batch: DataFrame, batch_id: int) -> None:
            write_batch(counts_table, expectation_report(batch, measures), batch_id)

        return foreach_batch(rule_results, counts_table, write_counts)

    def note_profiles(self, changes: DataFrame) -> None:
        """Record (customer_id, is_new) before profiles are upserted, as a retry cannot detect the changes afterwards."""
        run_changes = changes.select(
            "customer_id", "is_new", lit(self.run_no).alias("run_no")
        )
        self.profile_changes.replace(self._own_profile_changes().union(run_changes))

    def close(self, profiles: Table) -> None:
        """Add the run to the ledger."""
        entries = self._failures_not_yet_booked().union(self._profile_counts(profiles))
        run_entries = entries.withColumn("run_no", lit(self.run_no)).coalesce(1)
        self.ledger.replace_partitions(run_entries, {"run_no": [self.run_no]})

    def _failures_not_yet_booked(self) -> DataFrame:
        """Subtract earlier runs' counts from the batch totals, so batches may be written or replayed by any run."""
        zero_rows = [
            (fact, measure, 0, 0)
            for fact, rules in FACT_RULES.items()
            for measure in (*rules, DROPPED)
        ]
        zero_counts = create_literal_df(
            self.spark, zero_rows, _LEDGER_ENTRY_SCHEMA.removeprefix("run_no int, ")
        )
        batch_counts = reduce(
            DataFrame.union, (self._rule_counts(fact).read() for fact in FACT_RULES)
        )
        recorded_counts = self.ledger.read().filter(col("dataset").isin(*FACT_RULES))
        return (
            zero_counts.union(
                batch_counts.selectExpr("dataset", "rule", "failed", "passed + failed")
            )
            .union(
                recorded_counts.selectExpr(
                    "dataset", "measure", "-hit_rows", "-total_rows"
                )
            )
            .groupBy("dataset", "measure")
            .agg(
                F.sum("hit_rows").alias("hit_rows"),
                F.sum("total_rows").alias("total_rows"),
            )
        )

    def _profile_counts(self, profiles: Table) -> DataFrame:
        changed = (
            self._own_profile_changes()
            .groupBy("customer_id")
            .agg(F.max("is_new").alias("is_new"))
        )
        counts = changed.selectExpr(
            "map('added', count_if(is_new), 'altered', count_if(NOT is_new)) AS counts"
        )
        return counts.select(
            lit(profiles.name), explode("counts"), lit(profiles.read().count())
        )

    def _own_profile_changes(self) -> DataFrame:
        return self.profile_changes.read().filter(col("run_no") == self.run_no)

    def _rule_counts(self, fact_name: str) -> Table:
        return self.staging.table(f"{fact_name}_rule_counts")
