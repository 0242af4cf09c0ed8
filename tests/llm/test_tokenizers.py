"""Token counts and BPE token IDs match the reference tokenizer libraries."""

import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tallyhouse.llm.token_counts import TokenCounter, count_tokens
from tallyhouse.sources.warehouse import read_table
from tests.llm.corpus import digest, documents, prose
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"the The THE ing aaaa a 's 'S 'll ' 12 3 ½ ... !? ==== é ß İ ΑΣ J 漢字 😀 𝒜 𝟗 ก".split(),
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> <| <s>".split(),
    *"   \n\t\r\x0b\x00\x1c\x85\xa0 \u200b\u3000\u0301\u030c\ufeff",
]


def make_edge_case_texts() -> list[str | None]:
    rng = Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    code_points = [code for code in range(0x32000) if not 0xD800 <= code < 0xE000]
    texts += ["a".join(map(chr, rng.choices(code_points, k=30))) for _ in range(300)]
    texts += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c", "ǰ"]
    return [*texts, None, "", " ", "ab" * 20_000, prose(rng, 50_000)]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_token_counts_match_reference(unusual_spark, name):
    encode = load_reference_encoder(name)
    rows = [
        (None, "no key"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(make_edge_case_texts()),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            count_tokens(documents(unusual_spark, rows), tokenizer_path(name))
        )
        == expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(name, *texts):
        docs_df = documents(spark, enumerate(texts))
        counts = collect_sorted_rows(
            count_tokens(docs_df, tokenizer_path(name), str(tmp_path))
        )
        return [n_tokens for *_, n_tokens in counts], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert count_with_cache(WORD_TOKENIZER, "a cat", "A \n Cat ", "a cat", "dog") == (
        [2, 2, 2, 1],
        2,
    )
    assert count_with_cache(WORD_TOKENIZER, "dog", "a red dog", "a red dog") == (
        [1, 3, 3],
        3,
    )
    assert count_with_cache(WORD_TOKENIZER, "DOG") == ([1], 3)
    assert count_with_cache(BYTE_TOKENIZER, "a cat", "A \n Cat ") == ([2, 5], 5)


def test_duplicate_rows_are_encoded_once(unusual_spark, tmp_path):
    docs_df = documents(unusual_spark, [(None, "a cat"), (1, "a red dog")] * 50)
    counts_df = count_tokens(docs_df, tokenizer_path(WORD_TOKENIZER), str(tmp_path))
    assert collect_sorted_rows(counts_df) == [(None, 5, 2)] * 50 + [(1, 9, 3)] * 50
    assert unusual_spark.read.parquet(str(tmp_path)).count() == 2


def test_worker_memory_is_bounded_for_long_words(monkeypatch):
    counter = TokenCounter(tokenizer_path(WORD_TOKENIZER))
    # Stub the encoder with one token per character so counting 200 MB of synthetic words is fast.
    monkeypatch.setattr(counter, "_encode", str)
    tracemalloc.start()
    try:
        for i in range(200):
            word = f"{i:x>1000000}"
            assert counter._count_batch(pa.array([word])).to_pylist() == [len(word)]
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 100 << 20


def test_token_ids_match_reference_and_round_trip(spark, codec):
    encode = load_reference_encoder(BYTE_TOKENIZER)
    texts = make_edge_case_texts()
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", codec.encode().alias("ids")
    )
    assert collect_sorted_rows(
        encoded_df.withColumn("decoded", codec.decode(F.col("ids")))
    ) == [(doc_id, encode(text or ""), text or "") for doc_id, text in enumerate(texts)]


def test_decoding_arbitrary_token_ids_matches_reference(spark, codec):
    rng = Random(5)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    id_sequences = [
        rng.choices([*range(256), 50_256, 60_000], k=12) for _ in range(300)
    ]
    expected = [
        reference_tokenizer.decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ] + [None, "", "a"]
    id_sequences += [None, [], [None, -1, 64]]
    ids_df = create_literal_df(spark, enumerate(id_sequences), "n int, ids array<int>")
    assert collect_sorted_rows(ids_df.select("n", codec.decode(F.col("ids")))) == list(
        enumerate(expected)
    )


def test_codec_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path(WORD_TOKENIZER))


def test_tokenization_queries_match_reference(spark, data_dir):
    word_encoder = load_reference_encoder(WORD_TOKENIZER)
    byte_encoder = load_reference_encoder(BYTE_TOKENIZER)
    expected_counts, expected_round_trips = [], []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        n_tokens = len(word_encoder(text))
        ids = byte_encoder(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2_048))
        expected_round_trips.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, data_dir))
        == expected_counts
    )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, data_dir))
        == expected_round_trips
    )


def test_tokenization_handles_empty_input(spark, codec):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df, tokenizer_path(WORD_TOKENIZER)).isEmpty()
    assert docs_df.select(codec.decode(codec.encode())).collect() == []
