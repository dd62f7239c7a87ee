"""Suppression list that prevents later loads from reintroducing customers erased from a warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from galley.operators.skew import broadcast_if_small
from galley.schemas import CUSTOMERS, REVIEWS, TableSpec
from galley.sources.interfaces import TableSource
from galley.sources.warehouse import Warehouse


class ErasedCustomers:
    """Erased customer ids, stored in the staging table `erased_customers`. Matching is exact, and nulls never match."""

    def __init__(self, warehouse: Warehouse):
        self._ids = warehouse.staging.table("erased_customers")

    def add(self, customers: DataFrame) -> None:
        self._ids.append_unseen(
            customers.select(*CUSTOMERS.key).dropna().distinct(), CUSTOMERS.key
        )

    def occur_in(self, df: DataFrame) -> bool:
        return self._ids.exists() and not self._join(df, "left_semi").isEmpty()

    def drop_from(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti") if self._ids.exists() else df

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast_if_small(self._ids.read()), list(CUSTOMERS.key), how
        ).select(*df.columns)


@dataclass(frozen=True)
class ErasureFilteredSource:
    """A source that filters erased customers out of the customer and review tables. Their orders are retained."""

    source: TableSource
    erased: ErasedCustomers

    def read(self, spec: TableSpec) -> DataFrame:
        df = self.source.read(spec)
        return self.erased.drop_from(df) if spec in (CUSTOMERS, REVIEWS) else df
