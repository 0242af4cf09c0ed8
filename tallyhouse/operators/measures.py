"""Compute many metrics over a set of tables while sharing scans and shuffles.

Profiles, checks and data tests are all lists of measures. Spark does not merge the branches of a
union, so separate queries would scan a table once per measure. Instead:

- The row measures of a table are combined into one global aggregation, which shuffles no data.
- Key measures that share a key are combined into one per-key aggregation over the union of all
  tables involved. Uniqueness, referential integrity and reconciliation metrics are derived from
  those totals without a join, and partial aggregation reduces hot keys before the shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.frames import Tables, has_columns, get_spark_session, union_all
from tallyhouse.functions.text import as_text_sql, literal, populated_sql, quoted
from tallyhouse.session import run_concurrently

# Wider aggregations compile slowly. Parquet is columnar, so extra scans read no extra data.
MAX_MEASURES_PER_SCAN = 40


@dataclass(frozen=True)
class RowMeasure:
    """Metrics aggregated over the rows of one table.

    `figures` maps metric names to SQL aggregates. A `{name}` placeholder refers to a row-level
    expression in `inputs`, which is evaluated once per row however many metrics or measures use it.
    """

    table: str
    columns: Sequence[str]
    figures: Mapping[str, str]
    inputs: Mapping[str, str] = field(default_factory=dict)

    @property
    def needs(self) -> list[tuple[str, Sequence[str]]]:
        """The required inputs, as (table, columns) pairs."""
        return [(self.table, self.columns)]


@dataclass(frozen=True)
class KeyedSum:
    """The per-key sum of `amount` in a table (row count by default); null for absent keys."""

    table: str
    key: tuple[str, ...]
    amount: str = "1"
    amount_columns: tuple[str, ...] = ()

    @property
    def side(self) -> tuple[str, tuple[str, ...]]:
        """The source (table, key) pair. Sums with the same source share a scan."""
        return self.table, self.key


@dataclass(frozen=True)
class KeyMeasure:
    """Metrics aggregated over the distinct keys of one or more tables, with null-safe key matching.

    `figures` maps metric names to SQL aggregates. These may use `{name}` for each sum in `tallies`,
    and the flags `key_present` (no key column is null) and `key_populated` (none is null or blank).
    They must ignore keys whose sums are all null, which other measures may have introduced.
    """

    tallies: Mapping[str, KeyedSum]
    figures: Mapping[str, str]

    @property
    def needs(self) -> list[tuple[str, Sequence[str]]]:
        """The required inputs, as (table, columns) pairs."""
        return [
            (spec.table, spec.key + spec.amount_columns)
            for spec in self.tallies.values()
        ]


@dataclass(frozen=True)
class CustomMeasure:
    """A custom query that returns one row of metrics, with the tables and columns it requires."""

    needs: Sequence[tuple[str, Sequence[str]]]
    compute: Callable[[Tables], DataFrame]


type Measure = RowMeasure | KeyMeasure | CustomMeasure
type Labels = Mapping[str, str | int | bool]
type Labelled[M] = tuple[Labels, M]


def conditional_sum_sql(amount: str, condition: str = "true") -> str:
    """Build a SQL aggregate that sums `amount` where `condition` holds, defaulting to 0."""
    return f"coalesce(sum(IF({condition}, {amount}, 0)), 0L)"


def is_applicable(measure: Measure, tables: Tables) -> bool:
    """Return whether all tables and columns required by the measure exist."""
    return all(has_columns(tables, table, columns) for table, columns in measure.needs)


def evaluate_measures(
    tables: Tables, measures: Iterable[Labelled[Measure]]
) -> DataFrame:
    """Return one row per measure, with its labels followed by its metrics.

    All measures must use the same label and metric names.
    """
    row_measures_by_table = defaultdict(list)
    key_measures = []
    queries = []
    for labels, measure in measures:
        match measure:
            case RowMeasure():
                row_measures_by_table[measure.table].append((labels, measure))
            case KeyMeasure():
                key_measures.append((labels, measure))
            case CustomMeasure():
                queries.append(
                    partial(_evaluate_custom_measure, tables, labels, measure)
                )
    for table, row_measures in row_measures_by_table.items():
        for batch in batched(row_measures, MAX_MEASURES_PER_SCAN):
            queries.append(partial(scan, tables[table], batch))
    queries += [
        partial(_evaluate_key_measures, tables, group)
        for group in _group_by_shared_key(key_measures)
    ]
    return union_all(run_concurrently(get_spark_session(tables), call, queries))


def scan(
    table: DataFrame, measures: Sequence[Labelled[RowMeasure]], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate row measures in a single table scan, returning a row per measure and `by` group."""
    aliases = _build_aliases(
        "input", (sql for _, measure in measures for sql in measure.inputs.values())
    )
    result_exprs = [
        _result_struct_sql(labels, m.figures, m.inputs, aliases)
        for labels, m in measures
    ]
    inputs_df = table.selectExpr(
        *by, *(f"{sql} AS {alias}" for sql, alias in aliases.items())
    )
    return _aggregate(inputs_df, result_exprs, by)


def _evaluate_key_measures(
    tables: Tables, measures: Sequence[Labelled[KeyMeasure]]
) -> DataFrame:
    aliases = _build_aliases(
        "tally", (spec for _, measure in measures for spec in measure.tallies.values())
    )
    sources = list(dict.fromkeys(spec.side for spec in aliases))
    # Coercing a string key to a numeric type could fail, so use strings if any key is a string.
    key_types = [
        tables[table].schema[name].dataType for table, key in sources for name in key
    ]
    key_sql = as_text_sql if StringType() in key_types else quoted
    key_cols = [f"key_{index}" for index in range(len(sources[0][1]))]

    def project_source(table: str, key: tuple[str, ...]) -> DataFrame:
        return tables[table].selectExpr(
            *(
                f"{key_sql(name)} AS {col}"
                for name, col in zip(key, key_cols, strict=True)
            ),
            *(
                f"{spec.amount if spec.side == (table, key) else 'NULL'} AS {alias}"
                for spec, alias in aliases.items()
            ),
        )

    key_totals_df = (
        union_all(project_source(table, key) for table, key in sources)
        .groupBy(*key_cols)
        .agg(
            F.expr(
                f"{' AND '.join(f'{col} IS NOT NULL' for col in key_cols)} AS key_present"
            ),
            F.expr(f"{populated_sql(*map(as_text_sql, key_cols))} AS key_populated"),
            *(F.expr(f"sum({alias}) AS {alias}") for alias in aliases.values()),
        )
    )
    result_exprs = [
        _result_struct_sql(labels, m.figures, m.tallies, aliases)
        for labels, m in measures
    ]
    return _aggregate(key_totals_df, result_exprs)


def _evaluate_custom_measure(
    tables: Tables, labels: Labels, measure: CustomMeasure
) -> DataFrame:
    return measure.compute(tables).selectExpr(*_build_label_columns(labels), "*")


def _group_by_shared_key(
    measures: Sequence[Labelled[KeyMeasure]],
) -> list[list[Labelled[KeyMeasure]]]:
    """Group measures that share a (table, key) source, directly or transitively."""
    groups = []
    for labels, measure in measures:
        sources = {spec.side for spec in measure.tallies.values()}
        members = [(labels, measure)]
        for group in [group for group in groups if group[0] & sources]:
            groups.remove(group)
            sources, members = group[0] | sources, group[1] + members
        groups.append((sources, members))
    return [members for _, members in groups]


def _build_aliases[T](prefix: str, values: Iterable[T]) -> dict[T, str]:
    return {
        value: f"_{prefix}_{index}" for index, value in enumerate(dict.fromkeys(values))
    }


def _build_label_columns(labels: Labels) -> list[str]:
    return [f"{literal(value)} AS {name}" for name, value in labels.items()]


def _result_struct_sql[T](
    labels: Labels,
    metrics: Mapping[str, str],
    operands: Mapping[str, T],
    aliases: Mapping[T, str],
) -> str:
    """Build the SQL struct for a measure's result, replacing placeholders with column aliases."""
    columns = {name: aliases[operand] for name, operand in operands.items()}
    aggregates = [
        f"{sql.format_map(columns)} AS {name}" for name, sql in metrics.items()
    ]
    return f"struct({', '.join(_build_label_columns(labels) + aggregates)})"


def _aggregate(
    df: DataFrame, result_exprs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    aggregated_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(result_exprs)}) AS results")
    )
    return aggregated_df.selectExpr(*by, "inline(results)")
