"""Tests for the Pitman-Yor language model against a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.errors import MissingInputError
from tillwise.llm import language_model, queries, queries_sql
from tillwise.llm.gibbs import SamplerConfig
from tillwise.llm.language_model import PitmanYorModel
from tillwise.llm.seating import PitmanYorPrior, log_stirling
from tillwise.llm.tables import stored
from tillwise.llm.word_grid import unpack_column


class ChineseRestaurantFranchise:
    """Reference sampler that tracks every table explicitly. Context None is the shared parent."""

    def __init__(self, dishes: int):
        self.dishes, self.dice = dishes, random.Random(15)
        self.tables = defaultdict(list)
        self.customers = Counter()
        self.opened = Counter()

    def weights(self, context, dish):
        prior = SamplerConfig.parent if context is None else SamplerConfig.contexts
        base_prob = (
            1 / self.dishes if context is None else sum(self.weights(None, dish))
        )
        new_table_mass = (
            prior.strength + prior.discount * self.opened[context]
        ) * base_prob
        masses = [
            *(size - prior.discount for size in self.tables[context, dish]),
            new_table_mass,
        ]
        return [mass / (prior.strength + self.customers[context]) for mass in masses]

    def move(self, context, dish, delta):
        tables = self.tables[context, dish]
        weights = self.weights(context, dish) if delta > 0 else tables
        (table_index,) = self.dice.choices(range(len(weights)), weights)
        previous_table_count = len(tables)
        tables.append(0)
        tables[table_index] += delta
        tables[:] = filter(None, tables)
        self.customers[context] += delta
        self.opened[context] += len(tables) - previous_table_count
        if len(tables) != previous_table_count and context is not None:
            self.move(None, dish, delta)


def extract_bigrams(text):
    tokens = [b"", *corpora.split_words(text), b""]
    return list(zip(tokens, tokens[1:]))


def generate_markov_text(rng, num_words):
    """Generate text with skewed word frequencies; about half the words depend on the previous one."""
    word_ids = [0]
    for _ in range(num_words):
        word_ids.append(
            word_ids[-1] + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.7))
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(16)
    return [*(generate_markov_text(rng, 40) for _ in range(80)), None, ""]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return PitmanYorModel.fit(corpora.documents(spark, training_texts))


@pytest.mark.parametrize("customers", [2, 9, 256, 257, 1500])
@pytest.mark.parametrize("appeal", [1e-9, 0.5, 20, 300, 1e5])
def test_sampled_table_counts_match_exact_distribution(customers, appeal):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.8)[customers] + table_counts * math.log(
        appeal
    )
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact_pmf @ table_counts
    stddev = math.sqrt(exact_pmf @ (table_counts - mean) ** 2)
    args = np.full(4000, customers), np.full(4000, appeal), np.random.default_rng(17)
    samples = PitmanYorPrior(0.8, 1).draw_tables(*args)
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(stddev, rel=0.1, abs=0.4)


def test_scores_match_sequential_gibbs_sampler(spark, model, training_texts):
    bigrams = [bigram for text in training_texts for bigram in extract_bigrams(text)]
    franchise = ChineseRestaurantFranchise(len({word for _, word in bigrams}) + 1)
    texts = [
        *(generate_markov_text(random.Random(seed), 300) for seed in range(4)),
        " ".join(training_texts[:9]),
    ]
    mean_probs = [np.zeros(len(extract_bigrams(text))) for text in texts]
    for sweep in range(30):
        for bigram in bigrams:
            if sweep:
                franchise.move(*bigram, -1)
            franchise.move(*bigram, 1)
        for probs, text in zip(mean_probs, texts if sweep >= 20 else ()):
            probs += [
                sum(franchise.weights(*bigram)) / 10 for bigram in extract_bigrams(text)
            ]
    scored_df = model.score(corpora.documents(spark, texts)).orderBy("doc_id")
    scores = [score for (score,) in collect_rows(scored_df.select("score"))]
    assert scores == pytest.approx(
        [np.log10(probs).sum() for probs in mean_probs], rel=0.01
    )


def test_probabilities_sum_to_one_per_context(model):
    model_table = model.block_tables().toArrow()
    words = np.append(np.unique(unpack_column(model_table, "dish_words")), 12345)
    contexts = words.repeat(len(words))
    next_words = np.tile(words, len(words))
    block_ids = model.grid.block_of(contexts, next_words)
    totals = Counter()
    for block_id in np.unique(block_ids):
        block_table = model_table.filter(model_table["shard"].to_numpy() == block_id)
        indices = np.flatnonzero(block_ids == block_id)
        model_block = language_model._ModelBlock(
            block_table, model.unknown, model.single_weight, 1
        )
        *_, scores = model_block.sums(contexts[indices], next_words[indices], indices)
        for context, score in zip(contexts[indices], scores):
            totals[context] += 10**score
    assert list(totals.values()) == pytest.approx([1] * len(words), abs=1e-5)


def test_splitting_hot_blocks_preserves_edge_case_scores(
    spark, model, monkeypatch, like_a_cluster
):
    rows = [
        (1, None),
        (2, ""),
        (3, "W1\tw2"),
        (3, "W1\tw2"),
        (None, "w2 w1"),
        (4, "new " * 50_000),
    ]
    documents_df = corpora.create_stored_df(
        spark, [(*row, "x") for row in rows], "doc_id long, text string, score string"
    )
    baseline_rows = model.score(documents_df).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.n_known) for row in baseline_rows] == [
        (3, 3),
        (1, 1),
        (1, 1),
        (3, 3),
        (3, 3),
        (50_001, 1),
    ]
    assert (
        baseline_rows[1].score == baseline_rows[2].score
        and baseline_rows[0].score < baseline_rows[3].score == baseline_rows[4].score
    )
    monkeypatch.setattr(language_model, "TOKENS_PER_BLOCK", 1000)
    split_rows = model.score(documents_df).orderBy("doc_id").collect()
    assert [row.score for row in split_rows] == pytest.approx(
        [row.score for row in baseline_rows]
    )
    assert collect_rows(model.score(corpora.documents(spark, []))) == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model_dir = str(tmp_path / "model")
    with pytest.raises(MissingInputError):
        PitmanYorModel.load(spark, model_dir)
    model.save(model_dir)
    documents_df = corpora.documents(spark, [None, "w1 w2 w3", "w2 new w1"])
    loaded_model = PitmanYorModel.load(spark, model_dir)
    assert_same_rows(
        loaded_model.score(documents_df), collect_rows(model.score(documents_df))
    )


@pytest.mark.parametrize("texts, known", [([], 0), ([None], 1)])
def test_fit_on_empty_or_null_only_corpus(spark, texts, known):
    model = PitmanYorModel.fit(
        corpora.documents(spark, texts), SamplerConfig(burn_in=0, samples=1)
    )
    (row,) = model.score(corpora.documents(spark, ["a b c d e f"])).collect()
    assert (row.n_tokens, row.n_known, model.train_tokens) == (7, known, known)
    assert -10 < row.score <= 0


def test_query_matches_sql_and_beats_token_count_baseline_on_held_out_texts(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    scored_df = stored(queries.language_model_scores(spark, data_dir))
    assert_matches_sql(
        scored_df.drop("score", "perplexity"), queries_sql.TOKEN_COUNT_SCORES, data_dir
    )
    baseline_score, model_score = (
        scored_df.where("held_out").groupBy().sum("base_score", "score").first()
    )
    assert baseline_score < model_score < 0
