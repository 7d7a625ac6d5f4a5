"""Tests for the pipeline stages on a corpus with low-quality, duplicate and contaminated texts."""

import random

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm import corpora
from tillwise.llm.tables import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, score string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the test corpus and return its directory.

    IDs below 100 are clean, 100-129 are low quality, 200 and 201 are duplicates,
    and 300 contains a benchmark item.
    """
    rng = random.Random(18)
    benchmark_item = corpora.random_text(rng, 20)
    footer = corpora.random_text(rng, 8)
    texts = {
        doc_id: f"{corpora.random_text(rng, 90)}\n{footer}" for doc_id in range(60)
    }
    texts |= {
        100 + i: corpora.random_text(rng, 40).replace(" ", "$$$ ") for i in range(30)
    }
    rewrapped = "\n".join(
        texts[2][start : start + 60].strip() for start in range(0, 540, 60)
    )
    texts |= {
        200: texts[1],
        201: rewrapped,
        300: f"{corpora.random_text(rng, 200)} {benchmark_item}",
    }
    rows = [(doc_id, text, None, "x", len(text)) for doc_id, text in texts.items()]
    tables = {
        "documents": (
            [*rows, rows[5], (70, None, None, None, None), (71, "", None, "x", 0)],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id < 100)) for doc_id in range(0, 130, 2)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, benchmark_item)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        corpora.create_stored_df(spark, *table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    documents_df, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, documents_df, folder))
        assert output_df.dtypes == documents_df.dtypes
        removed_ids[name] = {row[0] for row in collect_rows(documents_df)} - {
            row[0] for row in collect_rows(output_df)
        }
        documents_df = output_df
    assert list(removed_ids.values()) == [set(range(100, 130)), {200}, {201}, {300}]
    assert (
        documents_df.count() == 63
        and documents_df.where("n_chars != length(text)").count() == 0
    )
    assert collect_rows(
        documents_df.where("contains(text, chr(10))").select("doc_id")
    ) == [(0,)]

    encoded_rows = collect_rows(
        corpus_pipeline.encode_tokens(spark, documents_df, folder)
    )
    assert len(encoded_rows) == 63 and {
        row[0] for row in encoded_rows if not row[1]
    } == {70, 71}


def test_drops_partial_benchmark_leaks_left_by_line_dedup(spark, tmp_path):
    rng = random.Random(19)
    lines = [corpora.random_text(rng, num_words) for num_words in (15, 25, 6)]
    benchmark_item = "\n".join(lines)
    texts = [
        f"{corpora.random_text(rng, 60)} {benchmark_item} {corpora.random_text(rng, 60)}"
        for _ in range(3)
    ]
    benchmark_df = corpora.create_stored_df(
        spark, [(1, benchmark_item)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    documents_df = corpora.documents(spark, [*texts, corpora.random_text(rng, 60)])

    documents_df = stored(
        corpus_pipeline.remove_repeated_lines(spark, documents_df, str(tmp_path))
    )
    partial_leak_ids = {
        doc_id
        for doc_id, text in collect_rows(documents_df)
        if lines[0] in text and lines[1] not in text
    }
    assert partial_leak_ids == {1, 2}
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, documents_df, str(tmp_path)
    )
    assert collect_rows(decontaminated_df.select("doc_id")) == [(3,)]


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded"]
    assert collect_rows(result_df) == []
