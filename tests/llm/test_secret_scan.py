"""The trigram-indexed secret scan matches a full scan. All credentials here are fake."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.definitions import SECRET_COUNTS_SQL
from tallyhouse.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    build_trigram_postings,
)
from tallyhouse.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.corpus import digest, documents
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)

# These keys and the fragments below are synthetic test data.
HEX_TOKEN = "0123456789abcdef" * 2
ACCESS_KEY_PREFIX = "AKIA" + "MADEUP" * 2
FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apikey toKen ſecret = : ' \" 😀 é İ short".split(),
    *(
        " ",
        "\n",
        "madeup123",
        HEX_TOKEN,
        HEX_TOKEN[1:],
        ACCESS_KEY_PREFIX,
        ACCESS_KEY_PREFIX[:-1],
        "ghp_" + "x" * 36,
        "=",
    ),
    *("db://user:madeup@host", "xoxb-0000000000", "-----BEGIN PRIVATE KEY-----"),
]


def find_reference_spans(text: str | None, rules=RULES) -> list[tuple[int, int, str]]:
    matches = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(start, end, kind) for start, _, end, kind in matches]


def assert_spans_match_reference(scanned_df, expected_row_count, rules=RULES):
    rows = scanned_df.select("text", "secrets").collect()
    assert len(rows) == expected_row_count
    for text, spans in rows:
        assert list(map(tuple, spans)) == find_reference_spans(text, rules)


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        (
            "(?i)(token|api_?key) *=",
            ["tok oke ken", "api pik ike key", "api pi_ i_k _ke key"],
        ),
        (r"\babc.*de[fg]", ["abc def", "abc deg"]),
        ("(?:abc)+x(?:def)*", ["abc"]),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in alternatives
    }


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|x", "(abc)?", "[^a]bc", r"\p{L}abc", "[a[b]cd]", "äöü"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", "[b-d]"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {1,4} {4}".split())
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None)
@given(
    PATTERNS.flatmap(
        lambda pattern: st.tuples(st.just(pattern), st.from_regex(pattern))
    )
)
def test_trigram_query_has_no_false_negatives(case):
    pattern, text = case
    assert any(
        all(trigram in text.lower() for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_spans_match_full_scan_on_edge_case_rows(unusual_spark):
    rng = Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [None, "", "token:secret:madeup123", f"😀 token={HEX_TOKEN} " * 5_000]
    rows = [(rng.choice([None, 1, i]), text) for i, text in enumerate(texts)] * 2
    assert_spans_match_reference(
        find_secrets(documents(unusual_spark, rows)), len(rows)
    )


def test_prebuilt_index_supports_new_rules_and_prunes_candidates(spark):
    rules = [Rule("ticket", "TICKET-[0-9]+"), Rule("digits", "[0-9]{3}")]
    docs_df = documents(spark, enumerate(["see\nTICKET-123", "😀ticket-1", "ti", None]))
    postings_df = build_trigram_postings(docs_df)
    assert_spans_match_reference(
        find_secrets(docs_df, rules=rules, postings=postings_df), 4, rules
    )
    partial_postings_df = postings_df.where("trigram <> 'ket'")
    assert_spans_match_reference(
        find_secrets(docs_df, rules=rules, postings=partial_postings_df), 4, rules[1:]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        f'😀 token = "{HEX_TOKEN}" é {ACCESS_KEY_PREFIX}',
        f"{HEX_TOKEN}{ACCESS_KEY_PREFIX}!",
        "clean",
        "",
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(99).cast("long")
    )
    redacted_df = redact_secrets(docs_df, placeholder="#", length="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars", "secrets") == [
        (0, '😀 #" é #', 8, "x"),
        (1, "##!", 3, "x"),
        (2, "clean", 99, "x"),
        (3, "", 99, "x"),
        (4, None, 99, "x"),
    ]


def test_secret_findings_query_outputs_spans_and_digest(spark, tmp_path):
    text = f"é secret:{HEX_TOKEN} {ACCESS_KEY_PREFIX} xoxb-0000000000"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:41,hex:9:41,access:42:58"
    main(["secret_findings", str(tmp_path), str(tmp_path / "findings")], spark)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "findings"))) == [
        (1, 1, 1, 1, digest(base_spans), f"{base_spans},slack_token:59:74"),
        (2, 0, 0, 0, digest(""), ""),
    ]


def test_secret_findings_query_matches_reference_sql_without_python_udfs(
    spark, data_dir
):
    findings_df = queries.secret_findings(spark, data_dir)
    expected = (
        create_duckdb_connection(data_dir).sql(SECRET_COUNTS_SQL).to_arrow_table()
    )
    assert_same_rows(findings_df.select(expected.column_names), expected)
    assert not re.search(
        "Python|Arrow|Pandas", findings_df._jdf.queryExecution().toString()
    )


def test_redact_secrets_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).isEmpty()
