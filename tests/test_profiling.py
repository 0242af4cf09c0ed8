"""Tests comparing profiles with hand-computed results and estimates with exact values."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.parsing import DOUBLE, INTEGER
from tallyhouse.jobs.summaries import monthly_column_profile
from tallyhouse.operators import formats, keys, profiling, sketches
from tallyhouse.operators.cells import list_source_columns
from tallyhouse.plans import monitoring, sql
from tallyhouse.sources.warehouse import read_raw
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_load_time,
    create_raw_arrow_table,
    collect_sorted_rows,
    create_string_df,
    write_tables,
)


@pytest.fixture(scope="module", params=["data_dir", "dirty_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cells(folder) -> dict[tuple[str, str], list[dict]]:
    cells_by_column = defaultdict(list)
    relation = create_duckdb_connection(folder).sql(sql.render_sql("parsed_cells"))
    projection = relation.select("table_name, column_name, value, parsed, _loaded_at")
    for cell in projection.to_arrow_table().to_pylist():
        cells_by_column[cell["table_name"], cell["column_name"]].append(cell)
    return cells_by_column


def count_non_null_values(cells: list[dict]) -> Counter:
    return Counter(cell["value"] for cell in cells if cell["value"] is not None)


def test_min_and_max_use_untrimmed_strings(spark):
    tables = {"t": create_string_df(spark, **{"a.`b`": ["10", "9", " ", None]})}
    assert collect_sorted_rows(profiling.profile_columns(tables)) == [
        ("t", "a.`b`", 4, 1, 1, " ", "9", 1, 2)
    ]


def test_column_names_are_not_interpreted_as_sql(spark):
    names = sorted(["${env:HOME}", "it's {x}", "*", "select", "a`) --"])
    df = create_string_df(spark, **{name: [name] for name in names})
    profile_df = profiling.profile_columns({"t": df})
    assert collect_sorted_rows(profile_df, "column_name", "minimum_value") == [
        (name, name) for name in names
    ]


def test_profiles_all_columns_of_wide_table_across_passes(spark):
    df = create_string_df(spark, **{f"c{i}": [str(i)] for i in range(100)})
    profile_df = profiling.profile_columns({"t": df})
    assert (
        dict(collect_sorted_rows(profile_df, "column_name", "minimum_value"))
        == df.first().asDict()
    )


def test_rejects_non_string_columns_unless_cast(spark):
    with pytest.raises(profiling.NotTextError, match="t.id is bigint"):
        profiling.profile_columns({"t": spark.range(12)})
    profile_df = profiling.profile_columns(
        {"t": profiling.cast_columns_to_string(spark.range(12))}
    )
    assert collect_sorted_rows(profile_df, "maximum_value") == [("9",)]


def test_value_rate_denominator_includes_null_rows(spark):
    tables = {"t": create_string_df(spark, a=["a", "a", "", None], nothing=[None] * 4)}
    assert collect_sorted_rows(profiling.profile_values(tables)) == [
        ("t", "a", "", 1, 0.25, 2),
        ("t", "a", "a", 2, 0.5, 1),
    ]


def test_value_profile_cardinality_limit_uses_exact_distinct_count(spark):
    values = [f"{i:02d}" for i in range(51)]
    tables = {"t": create_string_df(spark, fifty=[*values[:50], None], more=values)}
    top_values = collect_sorted_rows(
        profiling.profile_values(tables), "column_name", "value"
    )
    assert top_values == [("fifty", value) for value in values[:10]]


def test_missingness_ranking_breaks_ties_by_column_name(spark):
    names = [f"c{i:02d}" for i in range(31)]
    df = create_string_df(
        spark, full=["x", "y"], **{name: ["x", None] for name in reversed(names)}
    )
    ranking_df = profiling.rank_missingness(profiling.profile_columns({"t": df}))
    assert [(row.position, row.column_name) for row in ranking_df.collect()] == list(
        enumerate(names[:30], 1)
    )


def test_type_profile_uses_typed_min_max_and_skips_missing_columns(spark):
    tables = {"t": create_string_df(spark, a=["\u00a09 ", "10", "1.0", "x", "", None])}
    candidates = dict.fromkeys([("t", "a"), ("t", "absent"), ("absent", "a")], INTEGER)
    assert collect_sorted_rows(profiling.profile_types(tables, candidates)) == [
        ("t", "a", "INTEGER", 4, 3, 1, "1", "10")
    ]
    assert profiling.profile_types(tables, {}).isEmpty()


@pytest.mark.parametrize(
    "ends", [("-0.00012345678901234567", "3000000000.0"), ("0.0", "100.1")]
)
def test_double_min_and_max_use_shortest_plain_notation(spark, ends):
    profile_df = profiling.profile_types(
        {"t": create_string_df(spark, a=ends)}, {("t", "a"): DOUBLE}
    )
    assert collect_sorted_rows(profile_df, "minimum_value", "maximum_value") == [ends]


def test_suggested_types_are_lossless(spark):
    columns = {
        "BOOLEAN": ["1", "0"] * 10,
        "INTEGER": ["2.0", "1e2"] * 9 + ["7", "oops"],
        "DECIMAL(18,2)": ["2.50", "3000000000"] * 10,
        "DOUBLE": ["2.505", "1"] * 10,
        "DATE": ["2024-01-02", "2024-01-02 00:00:00"] * 10,
        "TIMESTAMP": ["2024-01-02", "2024-01-02 00:00:01"] * 10,
        "VARCHAR": ["01000"] * 2 + ["20000"] * 18,
    }
    suggestions_df = formats.suggest_types({"t": create_string_df(spark, **columns)})
    suggested_types = collect_sorted_rows(
        suggestions_df, "column_name", "suggested_type"
    )
    assert suggested_types == [(name, name) for name in sorted(columns)]


def test_containment_supports_more_than_64_columns(spark):
    tables = {
        "wide": create_string_df(spark, **{f"c{i:02d}": [str(i)] for i in range(70)}),
        "few": create_string_df(spark, id=["0", "62", "63", "69", "69", " "]),
    }
    overlaps_df = keys.measure_containment(tables, list_source_columns(tables)).filter(
        "containment > 0"
    )
    overlapping_columns = ["c00", "c62", "c63", "c69"]
    assert collect_sorted_rows(
        overlaps_df, "child_column", "parent_column", "containment"
    ) == [
        *((column, "id", 1.0) for column in overlapping_columns),
        *(("id", column, 0.25) for column in overlapping_columns),
    ]


def test_sketches_stay_within_error_bounds_when_full_and_merged(spark):
    df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id > 295499 THEN 'late' "
        "WHEN id < 2200 THEN 'light' ELSE STRING(id) END AS key",
        "STRING(id * 7919 % 300000) AS number",
    )
    heavy_hitters_df = sketches.find_heavy_hitters({"t": df}, [("t", "key")])
    assert dict(
        collect_sorted_rows(heavy_hitters_df, "value", "estimated_count")
    ) == pytest.approx({"third": 100_000, "late": 3_000}, abs=750)
    quantiles_df = sketches.estimate_quantiles({"t": df}, {("t", "number"): DOUBLE})
    for percent, value in collect_sorted_rows(quantiles_df, "percent", "value"):
        assert value == pytest.approx(percent * 3_000, abs=300)


def test_incremental_profile_counts_each_batch_once_regardless_of_split(
    spark, dirty_dir, warehouse
):
    tables = read_raw(spark, dirty_dir, "orders", "order_items", "geolocation")
    profile = monthly_column_profile(warehouse)
    for batch_filter in ("hash(*) < 0", "hash(*) >= 0", "hash(*) < 0"):
        profile.add(
            batch_filter, {name: df.filter(batch_filter) for name, df in tables.items()}
        )
    expected = create_duckdb_connection(dirty_dir).sql(
        sql.render_sql("incremental_column_profile")
    )
    assert_same_rows(profile.read(), expected.to_arrow_table())


INCREMENTAL_JOBS = [
    monitoring.incremental_column_profile,
    monitoring.cumulative_distinct_counts,
]


@pytest.mark.parametrize("query", INCREMENTAL_JOBS)
def test_incremental_profile_includes_late_files_and_skips_processed_files(
    spark, warehouse, tmp_path, query
):
    folder = write_tables(tmp_path / "in box+é")
    items_path = Path(folder, "raw_order_items.parquet")
    items_path.unlink()
    items_path.mkdir()

    def add_file_and_resume(file_name: str, *days: int):
        rows = [
            {"order_id": file_name, "_loaded_at": get_load_time(day)} for day in days
        ]
        pq.write_table(
            create_raw_arrow_table("order_items", rows), items_path / file_name
        )
        return query(spark, folder, warehouse.root).toArrow()

    add_file_and_resume("first", 1, 300)
    add_file_and_resume("same time", 300)
    incremental_result = add_file_and_resume("older", 0, 299)
    assert_same_rows(incremental_result, query(spark, folder))

    # Corrupt a processed file but keep its size and mtime, so the job passes only if it skips it.
    original_stat = (items_path / "same time").stat()
    (items_path / "same time").write_bytes(b"?" * original_stat.st_size)
    os.utime(
        items_path / "same time",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    assert add_file_and_resume("newer", 400).num_rows > incremental_result.num_rows


@pytest.mark.parametrize("query", INCREMENTAL_JOBS)
def test_incremental_profile_resets_after_reload(spark, warehouse, query):
    for row_count in (2, 2, 1):
        with warehouse.raw.publishing() as draft:
            for name in ("customers", "order_items"):
                draft.write(
                    name,
                    spark.createDataFrame(
                        create_raw_arrow_table(name, [{}] * row_count)
                    ).coalesce(1),
                )
        assert set(
            collect_sorted_rows(
                query(spark, warehouse.root, warehouse.root), "row_count"
            )
        ) == {(row_count,)}
