"""Data quality checks. Each reports its failing rows for repair, and a suite counts failures in few scans.

As in SQL, a null fails only the not-null check.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.lookup import flag_listed

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A validation rule for one column of a named relation."""

    name: ClassVar[str]
    relation: str
    column: str


class RowCheck(Check):
    """A check evaluated independently on each row."""

    def fails(self) -> Column:
        raise NotImplementedError


class ValueCheck(Check):
    """A check evaluated on the distinct values of the column."""

    def failing(self, relations: Relations) -> DataFrame:
        raise NotImplementedError

    def mark(
        self, value_counts: DataFrame, relations: Relations, failures_col: str
    ) -> DataFrame:
        """Add a failure count to ``value_counts``, which holds each distinct ``value`` and its ``occurrences``."""
        raise NotImplementedError


class NotNull(RowCheck):
    """Fails for a null value; empty strings pass."""

    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Fails for a value that is not exactly one of ``accepted``."""

    name = "accepted_values"
    accepted: tuple[str, ...]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.accepted)


@dataclass(frozen=True)
class InRange(RowCheck):
    """Fails for a value below ``lowest`` or above ``highest``."""

    name = "in_range"
    lowest: float
    highest: float

    def fails(self) -> Column:
        return ~F.col(self.column).between(self.lowest, self.highest)


@dataclass(frozen=True)
class AgreesWith(RowCheck):
    """Fails for a value that differs from the one in the column ``other``."""

    name = "agrees_with"
    other: str

    def fails(self) -> Column:
        return F.col(self.column) != F.col(self.other)


class Unique(ValueCheck):
    """Fails once per duplicated value, regardless of how many times it occurs."""

    name = "unique"

    def failing(self, relations: Relations) -> DataFrame:
        grouped = relations[self.relation].groupBy(F.col(self.column).alias("value"))
        return grouped.agg(F.count("*").alias("occurrences")).filter(self._repeats())

    def mark(
        self, value_counts: DataFrame, relations: Relations, failures_col: str
    ) -> DataFrame:
        return value_counts.withColumn(failures_col, self._repeats().cast("long"))

    @staticmethod
    def _repeats() -> Column:
        return F.col("value").isNotNull() & (F.col("occurrences") > 1)


@dataclass(frozen=True)
class Relationships(ValueCheck):
    """Fails for each row whose foreign key is missing from the same-named column of ``parent``."""

    name = "relationships"
    parent: str

    def failing(self, relations: Relations) -> DataFrame:
        # Duplicate parent keys do not affect an anti join, and deduplicating them would prevent
        # adaptive query execution (AQE) from splitting skewed partitions.
        children = relations[self.relation].filter(F.col(self.column).isNotNull())
        return children.join(
            relations[self.parent].select(self.column), self.column, "left_anti"
        )

    def mark(
        self, value_counts: DataFrame, relations: Relations, failures_col: str
    ) -> DataFrame:
        flagged = flag_listed(
            value_counts,
            relations[self.parent].select(F.col(self.column).alias("value")),
            "value",
        )
        is_orphan = F.col("value").isNotNull() & ~F.col("listed")
        return flagged.withColumn(
            failures_col, F.when(is_orphan, F.col("occurrences"))
        ).drop("listed")


def find_failing_rows(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return the failing rows of all checks, unioned by name and labelled with ``relation`` and ``column_name``.

    All row checks of a relation share one scan, and a row appears once for each check that it fails.
    """
    failures, row_checks = [], defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks[check.relation].append(check)
        else:
            failures.append(
                (check.relation, check.failing(relations), F.lit(check.column))
            )
    for relation, group in row_checks.items():
        failed_columns = F.array_compact(
            F.array(*(F.when(check.fails(), check.column) for check in group))
        )
        fails_any = reduce(or_, (check.fails() for check in group))
        failures.append(
            (relation, relations[relation].filter(fails_any), F.explode(failed_columns))
        )

    labelled = (
        df.select(F.lit(relation).alias("relation"), column.alias("column_name"), "*")
        for relation, df, column in failures
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _count_failures(
    relations: Relations, checks: Sequence[Check], group_col: str | None
) -> DataFrame:
    checks_by_alias = {f"failures_{index}": check for index, check in enumerate(checks)}
    row_failures = [
        F.count_if(check.fails()).alias(alias)
        for alias, check in checks_by_alias.items()
        if isinstance(check, RowCheck)
    ]
    keys = [F.col(group_col).alias("value")] if group_col else []
    counts = (
        relations[checks[0].relation]
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"), *row_failures)
    )
    for alias, check in checks_by_alias.items():
        if isinstance(check, ValueCheck):
            counts = check.mark(counts, relations, alias)

    result_structs = [
        F.struct(
            F.lit(check.relation).alias("relation"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.coalesce(F.sum(alias), F.lit(0)).alias("failures"),
        )
        for alias, check in checks_by_alias.items()
    ]
    return counts.agg(F.array(*result_structs).alias("lines")).select(F.inline("lines"))


def run_checks(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    A relation is scanned once per column that has value checks, and its row checks share one of those scans.
    """
    default_group_cols = {
        check.relation: check.column
        for check in checks
        if isinstance(check, ValueCheck)
    }
    checks_by_scan = defaultdict(list)
    for check in checks:
        group_col = (
            check.column
            if isinstance(check, ValueCheck)
            else default_group_cols.get(check.relation)
        )
        checks_by_scan[check.relation, group_col].append(check)
    counts = (
        _count_failures(relations, group, group_col)
        for (_, group_col), group in checks_by_scan.items()
    )
    return reduce(DataFrame.union, counts).withColumn("passed", F.col("failures") == 0)
