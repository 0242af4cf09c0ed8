"""Unpivot string columns from multiple tables into one long-format DataFrame."""

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.lineage import get_source_columns
from tallyhouse.functions.text import choice_sql, quoted

type ColumnRef = tuple[str, str]


def list_source_columns(tables: Tables) -> list[ColumnRef]:
    """Return all (table, column) pairs, excluding lineage columns."""
    return [
        (table, column)
        for table, df in tables.items()
        for column in get_source_columns(df)
    ]


class UnpivotedCells:
    """Unpivoted columns. `frame` has one row per cell: `column_id`, `value` and `carried` columns.

    Each table is scanned once. Columns are encoded as integer IDs to keep grouping and shuffling
    cheap; `named` restores the names on the aggregated result.
    """

    def __init__(
        self, tables: Tables, columns: Iterable[ColumnRef], carried: Sequence[str] = ()
    ) -> None:
        self.columns = sorted(set(columns))
        array_dfs = []
        for table, indexed_refs in groupby(
            enumerate(self.columns), lambda item: item[1][0]
        ):
            ids, names = zip(
                *((index, quoted(name)) for index, (_, name) in indexed_refs),
                strict=True,
            )
            array_dfs.append(
                tables[table].selectExpr(
                    f"{ids[0]} AS _first_id",
                    f"array({', '.join(names)}) AS _values",
                    *carried,
                )
            )
        self.frame = (
            union_all(array_dfs)
            .selectExpr("_first_id", "posexplode(_values)", *carried)
            .selectExpr("_first_id + pos AS column_id", "col AS value", *carried)
        )

    def among_sql(self, columns: Iterable[ColumnRef]) -> str:
        """Return a SQL predicate that matches cells from any of the given columns."""
        return f"column_id IN ({', '.join(str(self.columns.index(ref)) for ref in columns)})"

    def named(self, summary_df: DataFrame) -> DataFrame:
        """Replace `column_id` with leading `table_name` and `column_name` columns."""
        table_names, column_names = zip(*self.columns, strict=True)
        return summary_df.selectExpr(
            f"{choice_sql('column_id', table_names)} AS table_name",
            f"{choice_sql('column_id', column_names)} AS column_name",
            "* EXCEPT (column_id)",
        )
