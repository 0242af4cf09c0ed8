"""Quality checks: each counts the rows it finds fault with, out of the rows it could judge.

Checks work on raw text and on typed tables alike. To add a kind of check, build a `Check` around
any measure whose figures are `affected_rows` and `total_rows`.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, literal_rows, session_of, union_all
from tallyhouse.functions.parsing import DECIMAL, TIMESTAMP, TargetType, money_sql
from tallyhouse.functions.text import as_text_sql, populated_sql, quoted
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.measures import (
    CustomMeasure,
    KeyMeasure,
    Measure,
    RowMeasure,
    Tally,
    applies,
    evaluate,
    total_sql,
)
from tallyhouse.operators.records import current_rows

RESULT_SCHEMA = (
    "check_name STRING, category STRING, status STRING, affected_rows BIGINT, total_rows BIGINT, "
    "affected_rate DOUBLE, description STRING"
)


class Category(StrEnum):
    """The kind of harm that a finding does to analysis."""

    CARDINALITY = "cardinality"
    COMPLETENESS = "completeness"
    CONSISTENCY = "consistency"
    GRAIN = "grain"
    INTEGRITY = "integrity"
    UNIQUENESS = "uniqueness"
    VALIDITY = "validity"


@dataclass(frozen=True)
class Check:
    """An expectation of the data. One that is not `enforced` is reported but cannot fail."""

    name: str
    category: Category
    description: str
    measure: Measure
    enforced: bool = True

    def observed(self) -> Self:
        """The same check, not enforced."""
        return replace(self, enforced=False)


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values should occur in a column of a parent table."""

    child: str
    column: str
    parent: str
    parent_column: str | None = None

    @property
    def parent_key(self) -> str:
        """The parent's column, which by default has the name of the child's."""
        return self.parent_column or self.column

    @property
    def tallies(self) -> dict[str, Tally]:
        """How many `children` and `parents` hold each value."""
        return {
            "children": Tally(self.child, (self.column,)),
            "parents": Tally(self.parent, (self.parent_key,)),
        }


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """One row per check, in `RESULT_SCHEMA`.

    The status is `skipped`, with null figures, if a table or column that the check needs is
    absent; `observed` if it is not enforced; and otherwise `passed` or `failed`.
    """
    repeated = [
        name
        for name, uses in Counter(check.name for check in checks).items()
        if uses > 1
    ]
    if repeated:
        raise ValueError(f"Check names must be unique: {', '.join(repeated)}")
    runnable = [check for check in checks if applies(check.measure, tables)]
    skipped = [
        (
            check.name,
            check.category.value,
            "skipped",
            None,
            None,
            None,
            check.description,
        )
        for check in checks
        if check not in runnable
    ]
    results = [_judge(tables, runnable)] if runnable else []
    if skipped or not runnable:
        results.append(literal_rows(session_of(tables), skipped, RESULT_SCHEMA))
    return union_all(results)


def _judge(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    labelled = [
        (
            {
                "check_name": check.name,
                "category": check.category.value,
                "description": check.description,
                "enforced": check.enforced,
            },
            check.measure,
        )
        for check in checks
    ]
    return evaluate(tables, labelled).selectExpr(
        "check_name",
        "category",
        "CASE WHEN NOT enforced THEN 'observed' WHEN affected_rows > 0 THEN 'failed' "
        "ELSE 'passed' END AS status",
        "coalesce(BIGINT(affected_rows), 0) AS affected_rows",
        "coalesce(BIGINT(total_rows), 0) AS total_rows",
        "coalesce(try_divide(DOUBLE(affected_rows), total_rows), 0) AS affected_rate",
        "description",
    )


def _figures(affected: str, total: str) -> dict[str, str]:
    return {"affected_rows": affected, "total_rows": total}


def row_rule(
    name: str,
    category: Category,
    description: str,
    table: str,
    columns: Sequence[str],
    fault: str,
) -> Check:
    """Rows for which the SQL condition `fault` over `columns` is true, of all rows."""
    figures = _figures("count_if({fault})", "count(*)")
    return Check(
        name,
        category,
        description,
        RowMeasure(table, columns, figures, {"fault": fault}),
    )


def populated(table: str, *columns: str) -> Check:
    """Rows in which any of the columns is null or blank, of all rows."""
    return row_rule(
        f"{table}_{'_and_'.join(columns)}_not_null",
        Category.COMPLETENESS,
        f"Every row of {table} needs a value for {' and '.join(columns)}.",
        table,
        columns,
        fault=f"NOT {populated_sql(*map(as_text_sql, columns))}",
    )


def unique(table: str, *key: str) -> Check:
    """Rows beyond the first of their key, of all rows. Keys are exact, and null equals null."""
    figures = _figures(total_sql("{rows} - 1"), total_sql("{rows}"))
    return Check(
        f"{table}_{'_and_'.join(key)}_unique",
        Category.UNIQUENESS,
        f"No two rows of {table} may have the same {' and '.join(key)}.",
        KeyMeasure({"rows": Tally(table, key)}, figures),
    )


def candidate_key(table: str, *key: str) -> list[Check]:
    """`populated` and `unique` for a key, both read off the same count per key."""
    figures = _figures(total_sql("{rows}", "NOT key_populated"), total_sql("{rows}"))
    from_counts = KeyMeasure({"rows": Tally(table, key)}, figures)
    return [replace(populated(table, *key), measure=from_counts), unique(table, *key)]


def references(link: ForeignKey) -> Check:
    """Child rows whose exact value no parent has, of the child rows where it is populated."""
    figures = _figures(
        total_sql("{children}", "key_populated AND {parents} IS NULL"),
        total_sql("{children}", "key_populated"),
    )
    return Check(
        f"{link.child}_{link.column}_references_{link.parent}",
        Category.INTEGRITY,
        f"Rows of {link.child} whose {link.column} is not in {link.parent} drop out of joins.",
        KeyMeasure(link.tallies, figures),
    )


def repeated_values(name: str, table: str, column: str) -> Check:
    """Observe rows beyond the first of their value, of the rows where the column is not null."""
    figures = _figures(
        total_sql("{rows} - 1", "key_present"), total_sql("{rows}", "key_present")
    )
    return Check(
        name,
        Category.CARDINALITY,
        f"A join to {table} on {column} multiplies rows wherever a value repeats.",
        KeyMeasure({"rows": Tally(table, (column,))}, figures),
        enforced=False,
    )


_REVERSED_TIMES = _figures(
    "count_if({later} < {earlier})", "count({later} < {earlier})"
)


def in_time_order(name: str, table: str, earlier: str, later: str) -> Check:
    """Rows whose `later` time is strictly before the `earlier`, of the rows where both parse."""
    times = {
        "earlier": TIMESTAMP.sql(as_text_sql(earlier)),
        "later": TIMESTAMP.sql(as_text_sql(later)),
    }
    return Check(
        name,
        Category.CONSISTENCY,
        f"In {table}, time must not run backwards from {earlier} to {later}.",
        RowMeasure(table, (earlier, later), _REVERSED_TIMES, times),
    )


def not_before_parent(
    name: str,
    link: ForeignKey,
    child_time: str,
    parent_time: str,
    parent_type: TargetType = TIMESTAMP,
) -> Check:
    """Child rows timed strictly before their parent's current row, of those where both times parse.

    With `parent_type` DATE, the parent's time counts from midnight.
    """
    parent_key = link.parent_key

    def compute(tables: Tables) -> DataFrame:
        parents = current_rows(
            tables[link.parent], [parent_key], [parent_time]
        ).selectExpr(
            f"{quoted(parent_key)} AS link",
            f"CAST({parent_type.sql(as_text_sql(parent_time))} AS TIMESTAMP_NTZ) AS earlier",
        )
        children = tables[link.child].selectExpr(
            f"{quoted(link.column)} AS link",
            f"{TIMESTAMP.sql(as_text_sql(child_time))} AS later",
        )
        return lookup(children, parents, "link").agg(
            F.expr("count_if(later < earlier) AS affected_rows"),
            F.expr("count(later < earlier) AS total_rows"),
        )

    needs = [
        (link.child, (link.column, child_time)),
        (link.parent, (parent_key, parent_time)),
    ]
    return Check(
        name,
        Category.CONSISTENCY,
        f"{link.child}.{child_time} must not be earlier than {link.parent}.{parent_time}.",
        CustomMeasure(needs, compute),
    )


def any_negative_sql(*columns: str) -> str:
    """Whether any column parses as an amount below zero at two places; never null."""
    texts = map(as_text_sql, columns)
    tests = [f"contains({text}, '-') AND {DECIMAL.sql(text)} < 0" for text in texts]
    return f"({' OR '.join(tests)}) IS TRUE"


def non_negative(name: str, table: str, *columns: str) -> Check:
    """Rows with an amount below zero at two places, of all rows. Unparseable text passes."""
    description = f"In {table}, {' and '.join(columns)} must be zero or more."
    fault = any_negative_sql(*columns)
    return row_rule(name, Category.VALIDITY, description, table, columns, fault)


def reconciliation(
    name: str,
    key: str,
    charged: tuple[str, Sequence[str]],
    paid: tuple[str, Sequence[str]],
    tolerance: Decimal,
) -> Check:
    """Observe keys whose totals in two tables differ by more than `tolerance`, of the keys in both.

    `charged` and `paid` are a table and its amount columns. Each column is summed by itself, and a
    key for which some column has no amount at all counts in the total only.
    """
    tallies = {}
    totals = []
    for side, (table, columns) in {"charged": charged, "paid": paid}.items():
        sums = {
            f"{side}_{index}": Tally(
                table, (key,), money_sql(as_text_sql(column)), (column,)
            )
            for index, column in enumerate(columns)
        }
        tallies |= {side: Tally(table, (key,)), **sums}
        totals.append(" + ".join(f"{{{alias}}}" for alias in sums))
    in_both = "key_present AND {charged} > 0 AND {paid} > 0"
    differs = f"abs(({totals[0]}) - ({totals[1]})) > {tolerance:f}"
    return Check(
        name,
        Category.CONSISTENCY,
        f"Per {key}, {' plus '.join(charged[1])} should add up to {' plus '.join(paid[1])}.",
        KeyMeasure(
            tallies,
            _figures(f"count_if({in_both} AND {differs})", f"count_if({in_both})"),
        ),
        enforced=False,
    )
