"""Study keys: repeated rows, what joins would multiply or lose, and undeclared relationships."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, literal_rows, session_of, union_all
from tallyhouse.functions.lineage import source_columns
from tallyhouse.functions.text import (
    as_text_sql,
    choice_sql,
    is_populated,
    populated_sql,
    quoted,
    trimmed,
)
from tallyhouse.operators.cells import Cells, ColumnRef
from tallyhouse.operators.checks import ForeignKey
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.measures import KeyMeasure, evaluate, total_sql

_BITS = 64

_FANOUT_FIGURES = {
    "child_rows": total_sql("{children}", "key_populated"),
    "matched_child_rows": total_sql("{children}", "key_populated AND {parents} > 0"),
    "joined_rows": total_sql("{children} * {parents}", "key_populated"),
    "childless_parent_keys": "count_if(key_populated AND {parents} > 0 AND {children} IS NULL)",
    "max_children": "coalesce(max(IF(key_populated, {children}, 0)), 0)",
    "max_parents": "coalesce(max(IF(key_populated, {parents}, 0)), 0)",
}


def profile_fanout(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """What following each foreign key would do to row counts, over populated values.

    The size of the join follows from the counts per key, so the join itself is never run.
    """
    measures = [
        (
            {
                "child_table": link.child,
                "column_name": link.column,
                "parent_table": link.parent,
            },
            KeyMeasure(link.tallies, _FANOUT_FIGURES),
        )
        for link in links
    ]
    return evaluate(tables, measures)


def profile_duplicates(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per table, how many rows are exact copies and how many keys carry conflicting content.

    Lineage is ignored. Key figures count populated keys, and are null for a table without a key.
    Rows are compared by their key and a 128-bit hash of the rest, so free text is never shuffled,
    and copies collapse in each task first.
    """

    def pack(table_id: int, name: str) -> DataFrame:
        key = keys.get(name, ())
        key_texts = [as_text_sql(column) for column in key]
        others = [as_text_sql(c) for c in source_columns(tables[name]) if c not in key]
        # The hash function passes over nulls, so their places are hashed too.
        content = "".join(f", {text}, {text} IS NULL" for text in others)
        return tables[name].selectExpr(
            f"{table_id} AS table_id",
            f"{populated_sql(*key_texts) if key else 'false'} AS keyed",
            f"array({', '.join(key_texts)}) AS key",
            f"xxhash64(1{content}) AS high",
            f"xxhash64(2{content}) AS low",
        )

    totals = (
        union_all(pack(table_id, name) for table_id, name in enumerate(tables))
        .groupBy("table_id", "keyed", "key", "high", "low")
        .count()
        .groupBy("table_id", "keyed", "key")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .groupBy("table_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.expr("count_if(keyed AND copies > 1) AS repeated"),
            F.expr("count_if(keyed AND variants > 1) AS conflicting"),
        )
    )
    listed = literal_rows(
        session_of(tables),
        [
            (table_id, name, bool(keys.get(name)))
            for table_id, name in enumerate(tables)
        ],
        "table_id INT, table_name STRING, has_key BOOLEAN",
    )
    every_table = listed.join(totals, "table_id", "left").fillna(0)
    return every_table.selectExpr(
        "table_name",
        "row_count",
        "distinct_rows",
        "row_count - distinct_rows AS surplus_rows",
        "IF(has_key, repeated, NULL) AS repeated_keys",
        "IF(has_key, conflicting, NULL) AS conflicting_keys",
    )


def suggest_repairs(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """The orphaned values of foreign keys that match just one parent if case and padding go.

    Gives the link's names, the `value`, the `parent_value` that was probably meant, and the
    `child_rows` that the repair would reconnect. All links share one join, of distinct values.
    """
    targets = list(dict.fromkeys((link.parent, link.parent_key) for link in links))
    tidied = F.lower(trimmed("value")).alias("tidied")
    parents = (
        union_all(
            tables[table].selectExpr(
                f"{target} AS target", f"{quoted(column)} AS value"
            )
            for target, (table, column) in enumerate(targets)
        )
        .groupBy("target", tidied)
        .agg(
            F.min("value").alias("parent_value"), F.max("value").alias("last_spelling")
        )
        .filter("parent_value = last_spelling")
    )
    children = union_all(
        tables[link.child].selectExpr(
            f"{number} AS link",
            f"{targets.index((link.parent, link.parent_key))} AS target",
            f"{quoted(link.column)} AS value",
        )
        for number, link in enumerate(links)
    )
    values = children.filter(is_populated("value")).groupBy(children.columns).count()
    return (
        lookup(values.select("*", tidied), parents, ["target", "tidied"], "inner")
        .filter("value <> parent_value")
        .selectExpr(
            f"{choice_sql('link', (link.child for link in links))} AS child_table",
            f"{choice_sql('link', (link.column for link in links))} AS column_name",
            f"{choice_sql('link', (link.parent for link in links))} AS parent_table",
            "value",
            "parent_value",
            "count AS child_rows",
        )
    )


def measure_dependencies(
    tables: Tables, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """For each (table, determinant, dependent), how nearly one column determines the other.

    Over the rows where both are populated, gives `row_count`, the determinant's `value_count`, its
    `ambiguous_values` (seen with several dependent values) and the `dissenting_rows` that differ
    from their value's commonest, which is the fewest rows to correct for the rule to hold.
    """
    pairs = union_all(
        tables[table].selectExpr(
            f"{rule} AS rule", f"{quoted(one)} AS a", f"{quoted(other)} AS b"
        )
        for rule, (table, one, other) in enumerate(rules)
    )
    totals = (
        pairs.filter(is_populated("a", "b"))
        .groupBy("rule", "a", "b")
        .count()
        .groupBy("rule", "a")
        .agg(F.sum("count").alias("seen"), F.max("count").alias("agreeing"))
        .groupBy("rule")
        .agg(
            F.sum("seen").alias("row_count"),
            F.count("*").alias("value_count"),
            F.expr("count_if(agreeing < seen) AS ambiguous_values"),
            F.expr("sum(seen - agreeing) AS dissenting_rows"),
        )
    )
    listed = literal_rows(
        session_of(tables),
        [(number, *rule) for number, rule in enumerate(rules)],
        "rule INT, table_name STRING, determinant STRING, dependent STRING",
    )
    return listed.join(totals, "rule", "left").fillna(0).drop("rule")


def measure_containment(tables: Tables, columns: Sequence[ColumnRef]) -> DataFrame:
    """For each two columns of different tables, the share of one's values that the other has.

    Rather than a join per pair, one aggregation finds the set of columns that holds each populated
    value, as bits. Values are then counted per set, and the overlaps are read off those few counts.
    Values are shuffled as 64-bit hashes, whose collisions are the only source of error.
    """
    cells = Cells(tables, columns)
    words = [
        f"bit_or(IF(column_id DIV {_BITS} = {word}, shiftleft(1L, column_id % {_BITS}), 0))"
        for word in range((len(cells.columns) - 1) // _BITS + 1)
    ]
    members = (
        f"filter(sequence(0, {len(cells.columns) - 1}), "
        f"id -> getbit(holders[INT(id DIV {_BITS})], id % {_BITS}) = 1)"
    )
    overlaps = (
        cells.frame.filter(populated_sql("value"))
        .groupBy(F.xxhash64("value"))
        .agg(F.expr(f"array({', '.join(words)}) AS holders"))
        .groupBy("holders")
        .count()
        .selectExpr("count", f"{members} AS members")
        .selectExpr("count", "members", "explode(members) AS child")
        .selectExpr("count", "child", "explode(members) AS parent")
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared"))
        .groupBy("child")
        .agg(F.expr("map_from_entries(collect_list(struct(parent, shared))) AS shared"))
    )
    pairs = literal_rows(
        session_of(tables),
        [
            (child_id, parent_id, *child, *parent)
            for child_id, child in enumerate(cells.columns)
            for parent_id, parent in enumerate(cells.columns)
            if child[0] != parent[0]
        ],
        "child INT, parent INT, child_table STRING, child_column STRING, parent_table STRING, "
        "parent_column STRING",
    )
    return pairs.join(overlaps, "child", "left").selectExpr(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        "coalesce(shared[parent], 0) / shared[child] AS containment",
    )
