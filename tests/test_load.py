"""Tests for loading and refreshing a warehouse, using synthetic source files."""

import hashlib
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import refresh
from tallyhouse.jobs.history import History
from tallyhouse.jobs.load import LoadError, load_sources
from tallyhouse.jobs.manifest import (
    BadManifestError,
    get_manifest_folder,
    verify_manifest,
    write_manifest,
)
from tallyhouse.jobs.stage import read_model
from tallyhouse.marketplace.schema import COLUMNS, SOURCES, get_source_stem
from tallyhouse.operators.profiling import compute_control_totals
from tallyhouse.plans.profiles import table_profile
from tallyhouse.sources.csv_files import (
    AmbiguousSourcesError,
    MalformedCsvError,
    MissingSourcesError,
)
from tallyhouse.sources.digests import digest_folder
from tests.support import collect_sorted_rows

SAMPLE_SOURCES = [SOURCES[0], SOURCES[-1]]


def write_sources(folder: Path, default: str | None = None, **csv_by_table: str) -> str:
    """Write one CSV per source from `csv_by_table`, falling back to `default`, then a header."""
    for table, columns in COLUMNS.items():
        path = folder / f"{get_source_stem(table)}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(csv_by_table.get(table) or default or ",".join(columns))
    return str(folder)


def read_visible_values(warehouse) -> set[tuple]:
    tables = warehouse.raw.current().read_all().values()
    return {tuple(collect_sorted_rows(df, "value")) for df in tables}


def test_loads_sources_as_string_tables_with_lineage(warehouse, tmp_path):
    result = load_sources(
        warehouse, write_sources(tmp_path / "in", "id,value\n01,first\n")
    )

    assert list(result.row_counts.items()) == [(table, 1) for table in COLUMNS]
    tables = warehouse.raw.current().read_all()
    assert [dtype for _, dtype in tables["orders"].dtypes] == ["string"] * 3 + [
        "timestamp"
    ]
    assert collect_sorted_rows(tables["orders"], "id", "_source_file") == [
        ("01", "ecommerce/orders.csv")
    ]
    assert len({df.first()["_loaded_at"] for df in tables.values()}) == 1
    assert collect_sorted_rows(compute_control_totals(tables)) == [
        (table, 1, 2, 0, 7) for table in sorted(COLUMNS)
    ]
    assert table_profile(warehouse.spark, warehouse.root).count() == len(COLUMNS)


def test_loads_source_folders_and_prefixed_export_files(warehouse, tmp_path):
    paths = [
        "ecommerce/customers/2024-01-01.csv",
        "ecommerce/customers/2024-01-02.csv",
        "seller-funnel/shop_marketing_qualified_leads_dataset.csv",
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("id\n1\n")
    tables = (
        load_sources(warehouse, str(tmp_path), SAMPLE_SOURCES)
        .snapshot.read_all()
        .values()
    )
    assert sorted(row["_source_file"] for df in tables for row in df.collect()) == paths


def test_reports_all_missing_sources_before_writing(warehouse, tmp_path):
    with pytest.raises(MissingSourcesError, match="customers.*orders.*closed_deals"):
        load_sources(warehouse, str(tmp_path / "nothing"))
    assert not Path(warehouse.root).exists()


def test_load_fails_if_any_file_is_empty(warehouse, tmp_path):
    folder = write_sources(tmp_path / "in box")
    Path(folder, "ecommerce/customers").mkdir()
    Path(folder, "ecommerce/customers/cut off.csv").touch()
    with pytest.raises(
        MalformedCsvError, match=r"empty: ecommerce/customers/cut off\.csv\Z"
    ):
        load_sources(warehouse, folder)


@pytest.mark.parametrize(
    ("names", "error"),
    [
        (["customers/a.csv", "customers/_b.csv"], MalformedCsvError),
        (["customers/a.csv", "customers/.c.csv"], MalformedCsvError),
        (["customers.csv", "old_customers_dataset.csv"], AmbiguousSourcesError),
        (
            ["shop_customers_dataset.csv", "lost_customers_dataset.csv"],
            AmbiguousSourcesError,
        ),
        (["customers/a.csv", "customers.csv"], AmbiguousSourcesError),
    ],
)
def test_load_error_names_hidden_or_ambiguous_file(warehouse, tmp_path, names, error):
    (tmp_path / "ecommerce/customers").mkdir(parents=True)
    for name in names:
        (tmp_path / "ecommerce" / name).write_text("id\n1\n")
    with pytest.raises(error, match=names[-1]):
        load_sources(warehouse, str(tmp_path), SOURCES[:1])


def test_reload_replaces_all_tables_atomically(warehouse, tmp_path):
    def load(value: str, **csv_by_table: str):
        folder = write_sources(
            tmp_path / "in", f"id,value\n1,{value}\n", **csv_by_table
        )
        return load_sources(warehouse, folder, SAMPLE_SOURCES)

    first_load = load("first")
    with pytest.raises(
        LoadError, match=r"\A.*marketing_qualified_leads.*1,second,surplus.*\Z"
    ):
        load("second", marketing_qualified_leads="id,value\n1,second,surplus\n")
    assert read_visible_values(warehouse) == {(("first",),)}
    assert warehouse.raw.superseded() == []

    load("third")
    assert read_visible_values(warehouse) == {(("third",),)}
    assert collect_sorted_rows(first_load.snapshot.read("customers"), "value") == [
        ("first",)
    ]


def test_refresh_resumes_after_interruption(warehouse, tmp_path, monkeypatch):
    header = ",".join(COLUMNS["order_payments"])
    folder = write_sources(
        tmp_path / "in", order_payments=f'{header}\na,1,boleto,"",5\nb,x,,,\n'
    )

    def interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(refresh, "build_models", interrupt)
        refresh.refresh_warehouse(warehouse, folder)
    resumed = refresh.refresh_warehouse(warehouse, folder)
    repeated = refresh.refresh_warehouse(warehouse, folder)

    assert warehouse.raw.current().version == 1
    assert warehouse.staged("stg_order_payments").current().version == 1
    assert History(warehouse).statuses() == {resumed.profile.run_id: "completed"}
    assert (resumed.profile, resumed.staging.models) == (
        repeated.profile,
        repeated.staging.models,
    )
    assert resumed.profile.failed_check_count == 1
    assert collect_sorted_rows(
        read_model(warehouse, "stg_order_payments"), "order_id"
    ) == [("a",)]
    failed_tests = {
        (test.test_kind, test.column_names) for test in resumed.staging.failed_tests
    }
    assert failed_tests == {
        ("not_null", "payment_installments"),
        ("relationships", "order_id"),
    }


def test_skip_unchanged_reloads_modified_files(warehouse, tmp_path):
    for value in ("first", "second"):
        folder = write_sources(tmp_path / "in", f"value\n{value}\n")
        load_sources(warehouse, folder, SAMPLE_SOURCES, skip_unchanged=True)
    assert read_visible_values(warehouse) == {(("second",),)}


def test_cli_exit_code_reports_failures(warehouse, tmp_path, capsys):
    def run_cli(*args: str) -> int:
        return main(args, warehouse.spark)

    sellers_csv = ",".join(COLUMNS["sellers"]) + "\ns,,,\ns,,,\n"
    folder = write_sources(tmp_path / "in", sellers=sellers_csv)
    assert run_cli("profile", warehouse.root) == 1
    assert run_cli("load", folder, warehouse.root) == 0
    assert run_cli("test", warehouse.root) == 1
    assert run_cli("stage", warehouse.root, "--model", "stg_orders", "--strict") == 0
    assert run_cli("stage", warehouse.root, "--model", "stg_sellers") == 1
    assert (
        run_cli(
            "query",
            "violations_unique",
            warehouse.root,
            "--output",
            str(tmp_path / "out"),
        )
        == 0
    )
    count_sql = (
        "SELECT 'kept ' || count(*) FROM stg_sellers JOIN raw_sellers USING (seller_id)"
    )
    assert run_cli("sql", warehouse.root, count_sql) == 0
    assert run_cli("runs", warehouse.root) == 0

    captured = capsys.readouterr()
    assert "load the sources first" in captured.err
    assert "kept 4" in captured.out
    assert "FAIL stg_sellers unique(seller_id): 1" in captured.out
    assert warehouse.spark.read.parquet(str(tmp_path / "out")).first().occurrences == 2


@pytest.fixture
def hashed_folder(tmp_path) -> tuple[str, list[tuple[str, str]]]:
    contents = {
        ".c.csv": b"hidden",
        "B.csv": b"\xff\x00",
        "_b.csv": b"hidden and longer",
        "_day=1/f.csv": b"f",
        "_late/d.csv": b"\xef\xbb\xbfmarked\r\nand ended\n\n",
        "a b/empty.csv": b"",
        "a/[1] 100%.csv": b"\xef\xbb\xbfmarked\n\xff\rand open",
        "a/deep/é.csv": b"x" * 100,
        "a/two\nlines.csv": b"many\n" * 2_000,
    }
    for path, content in (contents | {"notes.txt": b"1", "LOUD.CSV": b"2"}).items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    digests = [
        (path, hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    ]
    return str(tmp_path / "in"), digests


def test_large_files_are_hashed_as_streams(spark, hashed_folder):
    folder, digests = hashed_folder
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    assert (
        collect_sorted_rows(
            digest_folder(session, folder, ".csv", max_bytes_in_memory=10)
        )
        == digests
    )


def test_hashes_small_and_large_files_through_viewfs_mount(spark, hashed_folder):
    folder, digests = hashed_folder
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./in", f"file://{folder}"
    )
    digests_df = digest_folder(
        spark, "viewfs://test/in", ".csv", max_bytes_in_memory=10
    )
    assert collect_sorted_rows(digests_df) == digests


def test_manifest_is_sorted_bytewise_and_overwrites_previous(warehouse, hashed_folder):
    folder, digests = hashed_folder
    write_manifest(warehouse, f"{folder}/a")
    manifest_df = write_manifest(warehouse, folder)

    assert collect_sorted_rows(manifest_df) == [
        (position, *entry) for position, entry in enumerate(digests, 1)
    ]
    part_files = sorted(Path(get_manifest_folder(warehouse)).glob("part-*"))
    text = "".join(part_file.read_text() for part_file in part_files)
    *unescaped_entries, (_, last_digest) = digests
    expected_lines = [f"{digest}  {path}" for path, digest in unescaped_entries] + [
        rf"\{last_digest}  a/two\nlines.csv",
        "",
    ]
    assert text.split("\n") == expected_lines


def test_verify_detects_added_changed_and_removed_files(warehouse, hashed_folder):
    folder, _ = hashed_folder
    assert main(["manifest", folder, warehouse.root], warehouse.spark) == 0
    assert main(["verify", folder, warehouse.root], warehouse.spark) == 0
    Path(folder, "B.csv").rename(Path(folder, "two  spaces.csv"))
    Path(folder, "a b/empty.csv").write_text("filled")
    Path(folder, "_b.csv").write_text("edited")
    output_path = f"{warehouse.root}/changes"
    assert (
        main(
            ["verify", folder, warehouse.root, "--output", output_path], warehouse.spark
        )
        == 1
    )
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(output_path), "file_path", "change"
    ) == [
        ("B.csv", "removed"),
        ("_b.csv", "changed"),
        ("a b/empty.csv", "changed"),
        ("two  spaces.csv", "added"),
    ]


@pytest.mark.parametrize(
    "text", [None, "abc  a.csv", f"{'0' * 64} a.csv", f"{'0' * 64}  a\n" * 2]
)
def test_rejects_missing_or_malformed_manifest(spark, tmp_path, text):
    if text:
        (tmp_path / "sums").write_text(text)
    with pytest.raises(BadManifestError):
        verify_manifest(spark, str(tmp_path / "sums"), str(tmp_path))
