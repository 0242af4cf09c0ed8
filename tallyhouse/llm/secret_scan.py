"""Find and redact credentials using a trigram index and only built-in Spark functions.

Each rule's pattern is compiled to a Boolean query over trigrams. The posting lists of those
trigrams are intersected to find candidate documents, and the regex runs only on the candidates. A
rule with no required trigram, such as a run of hex digits, runs on every document.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import get_unused_column_name, named, sanitize_text
from tallyhouse.llm.sieves import sparse_left_join
from tallyhouse.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret: the leftmost non-overlapping matches of `pattern`.

    The whole match is reported if capture group `group` has at least `min_length` characters. The
    pattern uses Java regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials in published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"(?<=://)[^\s:/@]+:[^\s/@]{4,}(?=@)"),
)
RULES = BASE_RULES + FORMAT_RULES
PLACEHOLDER = "[REDACTED]"


def build_trigram_postings(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    trigrams: Collection[str] | None = None,
) -> DataFrame:
    """Build an inverted index with one row per lowercase `trigram` and `document` containing it.

    `document` is a hash of the key. If `trigrams` is given, only those are indexed, which is enough
    for a single scan. Otherwise the full index is built and can be stored and reused for any rules.
    """
    lowercased = docs.select(
        F.xxhash64(named(key)).alias("document"),
        F.lower(sanitize_text(text)).alias("lowered"),
    )
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("lowered", F.lit("(?s)(?=(...))."), 1)
        )
    else:
        query_trigrams = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = F.filter(
            query_trigrams, lambda trigram: F.contains("lowered", trigram)
        )
    return lowercased.select(F.explode(doc_trigrams).alias("trigram"), "document")


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an `output` column to `docs` listing each row's secrets as (start, end, kind) spans.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start
    and then by rule; spans from different rules may overlap. Null or empty text gives an empty
    list. Null and duplicate keys only add candidates, so each row still gets the spans of its own
    text. An existing `output` column is replaced. `postings` may be a prebuilt index of the same
    documents.
    """
    if not rules:
        raise ValueError("There are no rules to scan for")
    queries = {
        rule_index: build_trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    queries = {
        rule_index: query for rule_index, query in queries.items() if query != MATCH_ALL
    }
    hash_col = get_unused_column_name(docs, f"{output}_document")
    rules_col = get_unused_column_name(docs, f"{output}_rules")
    df = docs.withColumn(hash_col, F.xxhash64(named(key)))
    if queries:
        trigrams = sorted(
            {
                trigram
                for query in queries.values()
                for clause in query
                for trigram in clause
            }
        )
        if postings is None:
            postings = build_trigram_postings(docs, key, text, trigrams)
        candidates = materialize(_find_candidate_documents(postings, trigrams, queries))
        df = sparse_left_join(df, candidates.toDF(hash_col, rules_col), hash_col)

    content = named(text).cast("string")
    spans_by_rule = []
    for rule_index, rule in enumerate(rules):
        is_candidate = (
            F.array_contains(named(rules_col), rule_index)
            if rule_index in queries
            else F.lit(True)
        )
        matches = F.when(
            content.rlike(rule.pattern), _find_match_spans(content, rule, rule_index)
        )
        spans_by_rule.append(F.coalesce(F.when(is_candidate, matches), F.array()))
    spans = F.transform(
        F.sort_array(F.concat(*spans_by_rule)), lambda span: span.dropFields("order")
    )
    return df.withColumn(output, spans).drop(hash_col, rules_col)


def redact_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in the text with `placeholder`, keeping all rows and columns of `docs`.

    Overlapping secrets become one placeholder. Null texts and texts without secrets are unchanged.
    `length` optionally names a text length column, which is recomputed for redacted rows.
    """
    spans_col = get_unused_column_name(docs, "secrets")
    scanned = find_secrets(docs, key, text, rules=rules, output=spans_col)
    updates = {text: _redact_spans(named(text), F.col(spans_col), placeholder)}
    if length:
        updates[length] = F.length(named(text))
    for name, value in updates.items():
        scanned = scanned.withColumn(
            name, F.when(F.size(spans_col) > 0, value).otherwise(named(name))
        )
    return scanned.drop(spans_col)


def _find_candidate_documents(
    postings: DataFrame, trigrams: Sequence[str], queries: Mapping[int, Query]
) -> DataFrame:
    """Return each document that matches a trigram query, with the indices of all matching queries.

    Each document's postings are aggregated into a bitset, so all intersections take one shuffle.
    """
    encoded = postings.filter(F.col("trigram").isin(trigrams)).select(
        "document",
        (F.array_position(F.lit(trigrams), F.col("trigram")) - 1).alias("number"),
    )
    bitset_words = [
        F.expr(
            f"bit_or(IF(number DIV 64 = {word}, 1L << int(number % 64), 0)) AS bits_{word}"
        )
        for word in range((len(trigrams) + 63) // 64)
    ]
    has_trigram = {
        trigram: F.expr(f"getbit(bits_{index // 64}, {index % 64}) = 1")
        for index, trigram in enumerate(trigrams)
    }
    candidate_rules = [
        F.when(
            reduce(
                or_, (reduce(and_, map(has_trigram.get, clause)) for clause in clauses)
            ),
            rule_index,
        )
        for rule_index, query in queries.items()
        for clauses in [sorted(map(sorted, query))]
    ]
    return (
        encoded.groupBy("document")
        .agg(*bitset_words)
        .select("document", F.array_compact(F.array(*candidate_rules)).alias("rules"))
        .filter("size(rules) > 0")
    )


def _find_match_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return one rule's match spans. End offsets are the prefix sums of gap and match lengths."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    segment_lengths = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    matches_with_offsets = F.arrays_zip(
        matches.alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("secret"),
        _prefix_scan(segment_lengths, lambda a, b: a + b).alias("end"),
    )
    return F.transform(
        F.filter(
            matches_with_offsets, lambda m: F.length(m["secret"]) >= rule.min_length
        ),
        lambda m: F.struct(
            (m["end"] - F.length(m["match"])).alias("start"),
            F.lit(rule_index).alias("order"),
            m["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative numbers, by doubling strides rather than n appends."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.nvl(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return _evaluate_once(values, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Redact the spans by joining the text segments outside them with the placeholder."""
    gaps = F.arrays_zip(
        F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0).alias("start"),
        F.array_append(spans["start"], F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_segments(characters: Column) -> Column:
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    return F.array_join(
        _evaluate_once(F.split(text, ""), extract_segments), placeholder
    )
