"""Test benchmark leak detection and license scanning against exact containment."""

import random
from fractions import Fraction

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.llm import queries, queries_sql
from tillwise.llm.containment import choose_lsh_params, containment_to_jaccard
from tillwise.llm.decontamination import decontaminate, find_leaks
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.licenses import scan_licenses

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("container, needle", [(1, 1), (31, 10), (64, 55), (5000, 10)])
def test_lsh_params_bound_false_negative_rate_at_threshold(container, needle):
    similarity = containment_to_jaccard(container, needle, Fraction(4, 5))
    rows_per_band, n_bands = choose_lsh_params(similarity, 1e-5)
    assert (1 - similarity**rows_per_band) ** n_bands <= 1e-5


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_find_leaks_matches_exact_containment(
    spark, monkeypatch, like_a_cluster, broadcast_bytes
):
    monkeypatch.setattr("tillwise.plans.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("tillwise.plans.joins.MAX_HOT_KEYS", 20)
    rng = random.Random(10)
    items = [
        corpora.random_text(rng, n_words)
        for n_words in (2, 4, 5, 9, 14, 14, 30, 31, 60, 200)
    ]
    passages = [
        corpora.make_near_duplicate(rng, item, n_edits)
        for item in items
        for n_edits in (0, 1, 2)
    ]
    passages += [item[:-12] for item in items] + [
        " ".join(items),
        items[4].upper().replace(" ", ",\n"),
    ]
    texts = [
        f"{corpora.random_text(rng, rng.randrange(300))} {passage}"
        for passage in passages
    ]
    texts += [
        f"{corpora.random_text(rng, 30_000)} {items[3]} end",
        items[0],
        None,
        "",
        "?!",
    ]
    items += [None, "..."]

    expected = []
    for item_id, words in enumerate(map(corpora.letters_of, items)):
        item_shingles = corpora.shingle_set(words, 5)
        for doc_id, text in enumerate(texts if item_shingles else ()):
            overlap = len(
                item_shingles
                & corpora.shingle_set(corpora.letters_of(text), min(len(words), 5))
            )
            if 5 * overlap >= 4 * len(item_shingles):
                expected.append((doc_id, item_id, overlap / len(item_shingles)))
    assert {0.8, 1.0} < {containment for *_, containment in expected}
    actual = find_leaks(
        corpora.documents(spark, texts),
        corpora.create_stored_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert_same_rows(actual, expected)


def test_decontaminate_handles_null_ids_duplicates_and_column_collisions(spark):
    leak = "what is the capital of Atlantis"
    clean_rows = [
        (1, "fine", "x"),
        (1, "fine", "x"),
        (None, None, None),
        (2, "fine too", "y"),
    ]
    rows = [*clean_rows, (None, f"Q: {leak}?", "z"), (2, leak, "z"), (2, leak, "z")]
    documents_df = corpora.create_stored_df(
        spark, rows, "doc_id long, text string, container string"
    )
    benchmark_df = corpora.create_stored_df(spark, [(None, leak)] * 2, BENCHMARK_SCHEMA)
    assert_same_rows(decontaminate(documents_df, benchmark_df), clean_rows)
    assert_same_rows(
        find_leaks(documents_df, benchmark_df), [(None, None, 1.0), (2, None, 1.0)]
    )
    assert_same_rows(
        decontaminate(
            documents_df, corpora.create_stored_df(spark, [], BENCHMARK_SCHEMA)
        ),
        rows,
    )
    assert collect_rows(find_leaks(corpora.documents(spark, []), benchmark_df)) == []


def test_drops_documents_sharing_any_13_gram_with_benchmark(spark):
    rng = random.Random(13)
    words = corpora.random_text(rng, 40).split()
    short_item = corpora.random_text(rng, 8)

    def make_ngram_texts(length):
        ngrams = [
            words[start : start + length] for start in range(len(words) - length + 1)
        ]
        return [
            corpora.random_text(rng, 5) + " " + ",\n".join(ngram).upper()
            for ngram in ngrams
        ]

    clean_texts = [*make_ngram_texts(12), " ".join([*words[:9], "and", *words[5:13]])]
    documents_df = corpora.documents(
        spark, [*clean_texts, *make_ngram_texts(13), short_item]
    )
    benchmark_df = corpora.create_stored_df(
        spark, enumerate([" ".join(words), short_item, None]), BENCHMARK_SCHEMA
    )
    assert_same_rows(decontaminate(documents_df, benchmark_df), enumerate(clean_texts))


def test_benchmark_leaks_query_matches_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.benchmark_leaks(spark, sf_dir), queries_sql.BENCHMARK_LEAKS, sf_dir
    )


def test_scan_licenses_finds_notices_at_any_offset_without_matching_similar_licenses(
    spark,
):
    rng = random.Random(11)
    cases = [
        (name, text, rng.randrange(300)) for name, text in TEMPLATES for _ in range(3)
    ]
    cases.append(("MIT", "THE\n * MIT-LICENSE", 30_000))
    texts = [
        f"{corpora.random_text(rng, offset)} {text} {corpora.random_text(rng, 9)}"
        for _, text, offset in cases
    ]
    expected = [
        (doc_id, name, 1.0, offset) for doc_id, (name, _, offset) in enumerate(cases)
    ]
    assert_same_rows(scan_licenses(corpora.documents(spark, texts)), expected)


def test_scan_licenses_handles_truncated_split_and_duplicate_notices_and_edge_cases(
    spark,
):
    rng = random.Random(12)
    words = corpora.random_text(rng, 22).split()
    filler = corpora.random_text(rng, 200)
    notice = " ".join(words)
    halves = (" ".join(words[:12]), " ".join(words[10:]))
    texts = [
        " ".join(words[:18]),
        " ".join(words[:17]),
        f" {filler} ".join(halves),
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        *[(None, f"a {notice} use freely {filler} {notice}")] * 2,
    ]
    documents_df = corpora.create_stored_df(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, license string"
    )
    template_rows = [
        ("Long", notice),
        ("Long", notice),
        (None, "Use freely!"),
        ("Blank", None),
    ]
    templates_df = corpora.create_stored_df(
        spark, template_rows, "license string, text string"
    )
    expected = [(0, "Long", 0.8, 0), (None, "Long", 1.0, 1), (None, None, 1.0, 23)]
    assert_same_rows(scan_licenses(documents_df, templates_df), expected)
    assert collect_rows(scan_licenses(documents_df, templates_df.limit(0))) == []
    assert collect_rows(scan_licenses(corpora.documents(spark, []), templates_df)) == []
