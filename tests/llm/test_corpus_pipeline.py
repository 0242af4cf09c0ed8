"""Test that each pipeline stage affects only the documents it targets."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.frames import create_literal_df
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows


def write_corpus(spark, folder, rows, labels):
    metadata_columns = {
        "lang": F.expr("IF(doc_id % 9 > 0, 'aa', NULL)"),
        "source": F.expr("string(doc_id % 7)"),
        "n_chars": F.length("text").cast("long"),
    }
    docs_df = documents(spark, rows).withColumns(metadata_columns)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs_df


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = Random(11)
    clean = {doc_id: prose(rng, 60) for doc_id in range(200)}
    # The toxic term and the password are synthetic test values.
    toxic = {doc_id: f"{prose(rng, 60)} grxbl grxbl" for doc_id in range(200, 240)}
    edge_cases = {
        240: None,
        241: "12 34",
        242: clean[0].upper(),
        243: "kalo passwd=madeup123 mine",
    }
    rows = [
        *(clean | toxic | edge_cases).items(),
        (1, clean[1]),
        (None, prose(rng, 30_000)),
    ]
    docs_df = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    )

    removed_ids, expected_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == expected_dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append([doc_id for (doc_id,) in collect_sorted_rows(removed_df)])
        docs_df = output_df
    assert removed_ids == [[240, 241], list(toxic), [1, 242], []]
    assert collect_sorted_rows(docs_df.filter("doc_id = 243"), "text", "n_chars") == [
        ("kalo [REDACTED] mine", 20)
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    packed_pieces = collect_sorted_rows(
        packed_df.filter("bin_id IS NOT NULL"), "doc_id", "piece"
    )
    assert [
        (doc_id,) for doc_id, piece in packed_pieces if piece == 0
    ] == collect_sorted_rows(docs_df, "doc_id")
    assert {doc_id for doc_id, piece in packed_pieces if piece > 0} == {None}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
