"""Define and evaluate column-level checks: unique, not null, accepted values and relationships."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.operators.joins import lookup
from forgelake.operators.rows import constant_rows, drop_null_keys, union_all

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality constraint on `model.column`."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def violations(self, read_table: TableReader) -> DataFrame:
        """Return the violations, loading models by name with `read_table`. The check passes if there are none."""

    @abstractmethod
    def failures(
        self, value: Column, occurrences: Column, has_parent: Column
    ) -> Column:
        """Return the failure count expression for one distinct column `value`, given as a string."""


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    name = "unique"

    def violations(self, read_table: TableReader) -> DataFrame:
        grouped = drop_null_keys(read_table(self.model), self.column).groupBy(
            F.col(self.column).alias("value")
        )
        return grouped.agg(F.count("*").alias("occurrences")).filter(
            F.col("occurrences") > 1
        )

    def failures(
        self, value: Column, occurrences: Column, has_parent: Column
    ) -> Column:
        return F.when(value.isNotNull() & (occurrences > 1), 1)


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. Each row with a null counts as one failure."""

    name = "not_null"

    def violations(self, read_table: TableReader) -> DataFrame:
        return read_table(self.model).filter(F.col(self.column).isNull())

    def failures(
        self, value: Column, occurrences: Column, has_parent: Column
    ) -> Column:
        return F.when(value.isNull(), occurrences)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that non-null values exactly match one of `values`. Each distinct invalid value counts as one failure."""

    name = "accepted_values"
    values: tuple[str, ...]

    def violations(self, read_table: TableReader) -> DataFrame:
        return read_table(self.model).filter(~F.col(self.column).isin(*self.values))

    def failures(
        self, value: Column, occurrences: Column, has_parent: Column
    ) -> Column:
        return F.when(~value.isin(*self.values) & (occurrences > 0), 1)


@dataclass(frozen=True)
class Relationships(Check):
    """Check that non-null foreign keys exist in `parent.parent_column`. Each orphan row counts as one failure."""

    name = "relationships"
    parent: str
    parent_column: str

    def violations(self, read_table: TableReader) -> DataFrame:
        parent_keys = (
            read_table(self.parent)
            .select(F.col(self.parent_column).alias(self.column))
            .distinct()
        )
        return lookup(
            drop_null_keys(read_table(self.model), self.column),
            parent_keys,
            self.column,
            how="left_anti",
        )

    def failures(
        self, value: Column, occurrences: Column, has_parent: Column
    ) -> Column:
        return F.when(value.isNotNull() & ~has_parent, occurrences)


def _value_count_key(check: Check) -> tuple[str, ...]:
    """Return the grouping key for checks that can share the same value counts."""
    parent_ref = (
        (check.parent, check.parent_column) if isinstance(check, Relationships) else ()
    )
    return check.model, check.column, *parent_ref


def _get_column_type(read_table: TableReader, model: str, column: str) -> str | None:
    """Return the column's data type, or `None` if the table or column does not exist."""
    try:
        return dict(read_table(model).dtypes).get(column)
    except (AnalysisException, FileNotFoundError):
        return None


def _referenced_columns(check: Check) -> list[tuple[str, str]]:
    """Return `(model, column)` pairs for the checked column and its parent column, if any."""
    key = _value_count_key(check)
    return list(zip(key[::2], key[1::2]))


def _value_counts(
    check_groups: Iterable[list[Check]], read_table: TableReader
) -> DataFrame:
    """Compute `occurrences` and `has_parent` per `value` and check group index (`subject`), scanning each model once.

    Integers are grouped without casting to string. Groups with only not-null checks collapse all non-null values.
    """
    stack_args_by_model = defaultdict(list)
    for group_id, checks in enumerate(check_groups):
        columns = _referenced_columns(checks[0])
        if all(isinstance(check, NotNull) for check in checks):
            value_template = "IF({} IS NULL, NULL, 0L), STRING(NULL)"
        elif all(
            _get_column_type(read_table, *column) in ("int", "bigint")
            for column in columns
        ):
            value_template = "BIGINT({}), STRING(NULL)"
        else:
            value_template = "BIGINT(NULL), STRING({})"
        for is_parent, (model, column) in zip((False, True), columns):
            stack_args_by_model[model].append(
                f"{group_id}, {value_template.format(f'`{column}`')}, {is_parent}"
            )
    unpivoted = union_all(
        read_table(model).selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (subject, number, text, is_parent)"
        )
        for model, args in stack_args_by_model.items()
    )
    return unpivoted.groupBy("subject", "number", "text").agg(
        F.coalesce("text", F.col("number").cast("string")).alias("value"),
        F.count_if(~F.col("is_parent")).alias("occurrences"),
        F.bool_or("is_parent").alias("has_parent"),
    )


def evaluate(checks: Sequence[Check], read_table: TableReader) -> DataFrame:
    """Return `model`, `column_name`, `check_name`, `failures`, `failing_rows` and `status` for each check.

    Every rule can be evaluated from value counts, so each model is scanned once and all checks share one
    aggregation. Partial aggregation reduces hot keys before the shuffle. A check that references a missing
    table or column gets status `error` and null counts, without affecting the other checks.
    """
    read_table, check_groups, rule_ids, check_rows = (
        cache(read_table),
        defaultdict(list),
        {},
        [],
    )
    for check in checks:
        group_id = rule_id = None
        if all(
            _get_column_type(read_table, *column)
            for column in _referenced_columns(check)
        ):
            check_groups[_value_count_key(check)].append(check)
            group_id = list(check_groups).index(_value_count_key(check))
            rule_id = rule_ids.setdefault(
                replace(check, model="", column=""), len(rule_ids)
            )
        check_rows.append((group_id, rule_id, check.model, check.column, check.name))
    schema = (
        "subject int, rule int, model string, column_name string, check_name string"
    )
    outcomes = constant_rows(SparkSession.active(), check_rows, schema)

    counts = dict.fromkeys(("failures", "failing_rows"), F.lit(None).cast("long"))
    if check_groups:
        failure_exprs = [
            rule.failures(*map(F.col, ("value", "occurrences", "has_parent")))
            for rule in rule_ids
        ]
        failure_counts = (
            _value_counts(check_groups.values(), read_table)
            .groupBy("subject")
            .agg(
                F.array(*map(F.sum, failure_exprs)).alias("failures"),
                F.array(
                    *(
                        F.sum(F.when(expr > 0, F.col("occurrences")))
                        for expr in failure_exprs
                    )
                ).alias("failing_rows"),
            )
        )
        outcomes = outcomes.join(failure_counts, "subject", "left")
        counts = {
            name: F.when(F.col("rule").isNotNull(), F.zeroifnull(F.get(name, "rule")))
            for name in counts
        }
    status = (
        F.when(counts["failures"] == 0, "pass")
        .when(counts["failures"] > 0, "fail")
        .otherwise("error")
    )
    return outcomes.withColumns({**counts, "status": status}).drop("subject", "rule")
