"""Test reading CSV files from a directory. All files, including malformed ones, are synthetic."""

import gzip
from random import Random

import pytest

from tallyhouse.functions.csv_text import Dialect
from tallyhouse.sources.csv_files import MalformedCsvError, read_csv, write_csv
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_string_df,
)


def read(spark, input_dir, content: bytes, **options):
    (input_dir / "file.csv").write_bytes(content)
    return read_csv(spark, str(input_dir), ["file.csv"], **options).drop("_source_file")


def make_random_texts(alphabet: str, count: int, seed: int) -> list[str | None]:
    rng = Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(7))) or None for _ in range(count)
    ]


@pytest.mark.parametrize(
    "extra", [b"", b'"x\r\ny","p\nq"\n'], ids=["single-line", "multi-line"]
)
def test_preserves_string_values(spark, tmp_path, extra):
    content = b'\xef\xbb\xbf"a",b\r\n007," "\n\n\r\n"",\r\nNULL,"say ""hi"", \\"\n#c, d \na,b\n'
    expected = [
        (None, None),
        ("#c", " d "),
        ("007", " "),
        ("NULL", 'say "hi", \\'),
        ("a", "b"),
    ]
    df = read(spark, tmp_path, content + extra)
    assert df.dtypes == [("a", "string"), ("b", "string")]
    assert collect_sorted_rows(df) == expected + [("x\r\ny", "p\nq")] * bool(extra)


def test_preserves_bare_carriage_returns_and_whitespace_lines(spark, tmp_path):
    assert collect_sorted_rows(read(spark, tmp_path, b"a\nx\ry\n  \n\x00")) == [
        ("\x00",),
        ("  ",),
        ("x\ry",),
    ]


def test_accepts_arbitrary_column_names(spark, tmp_path):
    df = read(spark, tmp_path, b'\n"two\nlines",a.b,`c` ,line\n1,2,3,4')
    assert df.columns == ["two\nlines", "a.b", "`c` ", "line"]
    assert collect_sorted_rows(df) == [("1", "2", "3", "4")]


@pytest.mark.parametrize("delimiter", [";", "\t", "|"])
def test_supports_custom_delimiters(spark, tmp_path, delimiter):
    content = 'a_b\n1,5_"x_\ny"\n'.replace("_", delimiter).encode()
    df = read(spark, tmp_path, content, dialect=Dialect(delimiter))
    assert collect_sorted_rows(df) == [("1,5", f"x{delimiter}\ny")]


@pytest.mark.parametrize("columns", ["a", "ab"])
@pytest.mark.parametrize(
    "alphabet", ['a", \\\t#é😀', 'a",\\\r\n\n é\0'], ids=["plain", "breaks"]
)
def test_write_read_round_trip(spark, tmp_path, alphabet, columns):
    df = create_string_df(
        spark,
        **{name: make_random_texts(alphabet, 2000, ord(name)) for name in columns},
    )
    write_csv(df.coalesce(3), tmp_path / "table")
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["table/*.csv"]).drop("_source_file"), df
    )


def test_reads_multiline_file_in_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    texts = [
        *make_random_texts('ab",\r\n\n', 1000, 3),
        "longer than a block\n" * 300,
        "x" * 4000,
        "end",
    ]
    df = create_string_df(session, id=list(map(str, range(len(texts)))), text=texts)
    write_csv(df.coalesce(1), tmp_path / "table")
    lines_df = session.read.text(str(tmp_path / "table"))
    assert lines_df.select("_metadata.file_block_start").distinct().count() > 10
    assert_same_rows(
        read_csv(session, str(tmp_path), ["table/*.csv"]).drop("_source_file"), df
    )


def test_reassembles_records_across_segment_boundaries(spark, tmp_path):
    df = read(spark, tmp_path, b"a\n" + b'"x\n\n\ny"\n' * 40_000)
    assert collect_sorted_rows(df.groupBy("a").count()) == [("x\n\n\ny", 40_000)]


def test_source_file_is_relative_for_paths_with_special_characters(spark, tmp_path):
    input_dir = tmp_path / "in [box] 100%+é"
    (input_dir / "t").mkdir(parents=True)
    (input_dir / "t" / "a b+c.csv").write_text("x\n1\n")
    (input_dir / "t" / "d.csv.gz").write_bytes(gzip.compress(b"x\n2\n"))
    df = read_csv(spark, str(input_dir), ["t/*"])
    assert collect_sorted_rows(df) == [("1", "t/a b+c.csv"), ("2", "t/d.csv.gz")]


@pytest.mark.parametrize(
    "content", [b"", b"\n\r\n", b"a,\n", b"a,A\n", b"_loaded_at\n", b'"a\n']
)
def test_rejects_invalid_headers(spark, tmp_path, content):
    with pytest.raises(MalformedCsvError):
        read(spark, tmp_path, content)


@pytest.mark.parametrize(
    "records",
    [
        b"1,2,3",
        b"1",
        b'"x\ny",2,3',
        b'1,"open\n2,3\n',
        b'1,5" disk\n2,3" disk',
        b'1,"x"y',
        b"1,\xff",
    ],
)
def test_malformed_records_raise_error_with_file_name(spark, tmp_path, records):
    with pytest.raises(Exception, match=r"file\.csv"):
        read(spark, tmp_path, b"a,b\n" + records).collect()


@pytest.mark.parametrize("value", ["2", '"2\n"'])
@pytest.mark.parametrize(
    "other", ["b,a\n3,4\n", "A,B\n3,4\n", 'A,B\n3,"\n"', "\n", "\ufeff"]
)
def test_rejects_mismatched_headers_with_either_parser(spark, tmp_path, value, other):
    (tmp_path / "one.csv").write_text(f"a,b\n1,{value}\n")
    (tmp_path / "two.csv").write_text(other)
    with pytest.raises(MalformedCsvError, match=r": two\.csv\Z"):
        read_csv(spark, str(tmp_path), ["*.csv"])


def test_supports_long_multiline_headers(spark, tmp_path):
    name = "line\n\n" * 200
    assert read(spark, tmp_path, f'a,"{name}"\n1,2'.encode()).columns == ["a", name]


def test_only_multiline_files_are_materialized_and_windowed(
    spark, tmp_path, stored_plans
):
    (tmp_path / "broken-up.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "plain.csv").write_text('"a",b\n2,z\n')
    df = read_csv(spark, str(tmp_path), ["*.csv"])
    assert collect_sorted_rows(df) == [
        ("1", "x\ny", "broken-up.csv"),
        ("2", "z", "plain.csv"),
    ]

    assert [file for file in df.inputFiles() if file.endswith(".csv")] == [
        (tmp_path / "plain.csv").as_uri()
    ]
    assert "(1 paths)" in stored_plans[0]
    assert (
        "".join([*stored_plans, get_physical_plan(df)]).count("Window [sum(toggle#")
        == 1
    )


def test_parser_selection_avoids_per_line_path_decoding(spark, tmp_path, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def capture_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", capture_plan_and_collect)
    read(spark, tmp_path, b"a,b\n1,2\n")
    (plan,) = [plan for plan in plans if "partial_" in plan]
    assert "decode" not in plan.rpartition("partial_")[2]


@pytest.mark.parametrize("name", ['"a', 'a"b', "é'\\", "a,b"])
def test_accepts_special_characters_in_first_column_name(spark, tmp_path, name):
    header = '"' + name.replace('"', '""') + '",c'
    df = read(spark, tmp_path, f"{header}\n\t1,2\r\né,3\n".encode())
    assert df.columns == [name, "c"]
    assert collect_sorted_rows(df.toDF("a", "c")) == [("\t1", "2"), ("é", "3")]
