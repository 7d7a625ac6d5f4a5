"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.llm import tiles
from tillwise.llm.line_dedup import LineMatchConfig, dedup_lines


def brute_force_line_dedup(texts):
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [corpora.shingle_set(line.strip(), 8) for _, line in lines]
    roots = corpora.find_component_roots(
        len(lines), corpora.find_similar_pairs(shingle_sets, "0.8")
    )
    retained_lines = [[] for _ in texts]
    for index, (doc_id, line) in enumerate(lines):
        if roots[index] == index:
            retained_lines[doc_id].append(line)
    return [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            text.count("\n") + 1 - len(retained_lines[doc_id]),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_first_line_of_each_component(spark, monkeypatch, like_a_cluster):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    rng = random.Random(6)
    frequent_line = corpora.random_text(rng, 50)
    chain_text = corpora.random_text(rng, 200)
    long_line = corpora.random_text(rng, 9000)
    lines = [
        corpora.make_near_duplicate(rng, frequent_line, rng.randrange(5))
        for _ in range(150)
    ]
    lines += [chain_text[start : start + 300] for start in range(0, 900, 12)]
    lines += [corpora.random_text(rng, rng.randrange(1, 30)) for _ in range(150)]
    lines += ["", "  ", "ok", " ok\r", "OK", "😀" * 9, "😀" * 12] * 5
    lines += [
        long_line,
        corpora.make_near_duplicate(rng, long_line, 100),
        long_line[:20_000] + corpora.random_text(rng, 4000),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    assert_same_rows(
        dedup_lines(corpora.documents(spark, texts)), brute_force_line_dedup(texts)
    )


def test_lsh_band_collision_rate_matches_theory():
    rng, config = random.Random(7), LineMatchConfig()
    texts = [corpora.random_text(rng, 18) for _ in range(3000)]
    left, right = ([text[start : start + 97] for text in texts] for start in (0, 10))
    collisions = config.band_keys(pa.array(left)) == config.band_keys(pa.array(right))
    assert collisions.mean() == pytest.approx(0.8**config.rows, abs=0.01)
    assert collisions.any(axis=1).mean() == pytest.approx(config.recall(0.8), abs=0.003)
    assert config.recall(0.8) > 0.998


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (2, "a\nb\na"),
        (2, "a\nb\na"),
        (None, "b\nc"),
        (3, "b"),
        (4, None),
        (5, ""),
        (6, "\n\n"),
    ]
    schema = "doc_id long, text string, line string, node string, lines_removed string"
    result_df = dedup_lines(
        corpora.create_stored_df(
            spark, [(*row, "x", None, "z") for row in rows], schema
        )
    )
    expected_texts = ["a\nb", "a\nb", "c", "", None, "", "\n\n"]
    removed_counts = [1, 1, 1, 1, 0, 0, 0]
    expected = [
        (row[0], text, "x", None, n)
        for row, text, n in zip(rows, expected_texts, removed_counts)
    ]
    assert_same_rows(result_df, expected)


def test_empty_input(spark):
    assert collect_rows(dedup_lines(corpora.documents(spark, []))) == []
