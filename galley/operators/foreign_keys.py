"""Referential integrity checks for unenforced foreign keys."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

# Sentinel `used_by` value for parent keys. Child keys use the index of their relation instead.
_PARENT_MARKER = -1


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `columns` of the `child` table to the same-named primary key of the `parent` table."""

    name: str
    child: str
    parent: str
    columns: tuple[str, ...]


def check_foreign_keys(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Count the checked child rows, null-key rows, orphan rows and distinct orphan keys for each relation.

    Instead of one join per relation, each table is scanned once to extract its primary and foreign keys. A single
    aggregation then matches them, and partial aggregation reduces hot keys before the shuffle.
    """

    def extract_keys(table: str) -> DataFrame:
        parent_keys = [
            _key_entry(relation, _PARENT_MARKER)
            for relation in relations
            if relation.parent == table
        ]
        child_keys = [
            _key_entry(relation, i)
            for i, relation in enumerate(relations)
            if relation.child == table
        ]
        return tables[table].select(inline(array(*parent_keys[:1], *child_keys)))

    key_counts_df = (
        reduce(DataFrame.union, map(extract_keys, tables))
        .groupBy("parent", "key")
        .agg(
            bool_or(col("used_by") == _PARENT_MARKER).alias("offered"),
            *(
                count_if(col("used_by") == i).alias(f"uses_{i}")
                for i in range(len(relations))
            ),
        )
    )
    summaries = (
        _summarize_relation(relation, col(f"uses_{i}"))
        for i, relation in enumerate(relations)
    )
    return key_counts_df.select(array(*summaries).alias("relations")).select(
        inline("relations")
    )


def _key_entry(relation: ForeignKey, relation_index: int) -> Column:
    """Build a struct with the key as a string array, so any key fits one column. The key is null if any part is."""
    all_non_null = reduce(operator.and_, map(isnotnull, relation.columns))
    key = when(
        all_non_null, array(*(col(name).cast("string") for name in relation.columns))
    )
    return struct(
        lit(relation.parent).alias("parent"),
        key.alias("key"),
        lit(relation_index).alias("used_by"),
    )


def _summarize_relation(relation: ForeignKey, reference_count: Column) -> Column:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, reference_count)), lit(0))

    is_orphan = isnotnull("key") & ~col("offered")
    return struct(
        lit(relation.name).alias("relation"),
        count_rows_where(lit(True)).alias("checked_rows"),
        count_rows_where(isnull("key")).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan & (reference_count > 0)).alias("orphan_keys"),
    )
