import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_extra_columns,
    words_of,
)
from tripflow.llm.attention import Adam, AttentionLayer
from tripflow.llm.language_model import train_language_model, with_subwords
from tripflow.llm.word_counts import count_words
from tripflow.workspace import materialize

SMALL_LAYER = AttentionLayer(inputs=7, outputs=5, context=6, width=4)
WORD_PAIRS = {"cat": "milk", "dog": "bone", "cow": "grass", "bird": "seed"}


def generate_sentences(seed: int, count: int = 30, fitting: bool = True) -> str:
    """Generate sentences whose first word determines the last (if `fitting`), so predicting it requires attention."""
    rng = random.Random(seed)
    animal_pairs = [
        (rng.choice(list(WORD_PAIRS)), rng.choice(list(WORD_PAIRS)))
        for _ in range(count)
    ]
    return " ".join(
        f"{animal} likes the {WORD_PAIRS[animal if fitting else other]}"
        for animal, other in animal_pairs
    )


@pytest.fixture
def case():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, len(SMALL_LAYER.initial(np.ones(5))))
    return (
        parameters,
        rng.integers(0, 7, (3, 6)),
        rng.integers(0, 5, (3, 6)),
        rng.random((3, 6)) < 0.7,
    )


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    docs_df = make_docs_df(
        spark, [(n, generate_sentences(n)) for n in range(4000)]
    ).coalesce(2)
    return train_language_model(
        materialize(with_subwords(docs_df, vocabulary), "subwords"), vocabulary
    )


def test_gradient_matches_finite_differences(case):
    parameters, windows, targets, loss_mask = case

    def loss(flat_weights):
        return -SMALL_LAYER.log_probabilities(
            SMALL_LAYER.split(flat_weights), windows, targets
        )[loss_mask].mean()

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert SMALL_LAYER.gradient(
        SMALL_LAYER.split(parameters), windows, targets, loss_mask
    ) == pytest.approx(expected, abs=1e-7)


def test_attention_is_causal_and_probabilities_sum_to_one(case):
    parameters, windows, targets, _ = case
    weights = SMALL_LAYER.split(parameters)
    perturbed_windows = np.where(np.arange(6) == 3, (windows + 1) % 7, windows)
    before, after = (
        SMALL_LAYER.log_probabilities(weights, inputs, targets)
        for inputs in (windows, perturbed_windows)
    )
    assert (before[:, :3] == after[:, :3]).all() and (
        before[:, 3:] != after[:, 3:]
    ).all()
    total = sum(
        np.exp(SMALL_LAYER.log_probabilities(weights, windows, np.full((3, 6), output)))
        for output in range(5)
    )
    assert total == pytest.approx(1)


def test_adam_converges_to_minimum():
    optimizer = Adam(np.zeros(2, np.float32), 0.1)
    for _ in range(300):
        optimizer.step(optimizer.parameters - np.float32([3, -2]))
    assert optimizer.parameters == pytest.approx([3, -2], abs=0.01)


def test_attention_learns_non_adjacent_word_dependencies(spark, vocabulary, model):
    docs_df = make_docs_df(
        spark,
        [
            (0, generate_sentences(10**6, 300)),
            (1, generate_sentences(10**6, 300, fitting=False)),
        ],
    )
    matched_score, mismatched_score = (
        row.score / 300
        for row in model.score(with_subwords(docs_df, vocabulary)).collect()
    )
    # Guessing the animal adds log10(4) to the loss per sentence; guessing the food too would double it.
    assert -1.3 * math.log10(4) < matched_score < -0.9 * math.log10(4)
    assert mismatched_score < 2 * matched_score
    assert np.bincount(model.classes, np.exp(model.log_shares)) == pytest.approx(1)


@pytest.mark.parametrize("overlap", [0, 4, 15])
def test_sliding_window_scores_match_per_token_scoring(
    spark, vocabulary, model, overlap
):
    texts = [
        " ".join(generate_sentences(n).split()[:n])
        for n in (0, 1, 3, 4, 14, 15, 16, 27, 28, 100)
    ]
    encoded_df = with_subwords(
        make_docs_df(spark, enumerate(texts)).coalesce(1), vocabulary
    )
    weights = model.layer.split(model.parameters)
    context_length = model.layer.context
    for row, scored_row in zip(
        encoded_df.collect(), model.score(encoded_df, overlap).collect()
    ):
        token_ids = [vocabulary.size, *np.frombuffer(row.subwords, "<u2")]
        total_log_prob = 0
        start = 0
        for position, target in enumerate(token_ids[1:]):
            start += (context_length - overlap) * (position == start + context_length)
            window = model.symbols[
                np.array(
                    [
                        (token_ids[start : position + 1] + [0] * context_length)[
                            :context_length
                        ]
                    ]
                )
            ]
            log_probs = model.layer.log_probabilities(
                weights, window, np.full((1, context_length), model.classes[target])
            )
            total_log_prob += log_probs[0, position - start] + model.log_shares[target]
        assert (scored_row.n_subwords, scored_row.score) == (
            len(token_ids) - 1,
            pytest.approx(total_log_prob / math.log(10), abs=1e-3),
        )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    docs_df = with_extra_columns(
        make_docs_df(spark, make_edge_case_rows()).coalesce(2), "score", "subwords"
    )
    encoded_df = materialize(with_subwords(docs_df, vocabulary), "subwords")
    rows = train_language_model(encoded_df, vocabulary).score(encoded_df).collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and extra_columns_preserved(rows)
        and all(-math.inf < row.score < 0 for row in rows)
    )
    assert sorted(row.doc_id for row in rows if row.n_subwords == 1) == [
        1000,
        1001,
        1002,
    ]
    untrained_model = train_language_model(encoded_df.limit(0), vocabulary)
    for row in untrained_model.score(encoded_df).collect():
        assert row.score / row.n_subwords == pytest.approx(
            -math.log10(vocabulary.size), abs=0.1
        )
    assert untrained_model.score(encoded_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("learned", "max_frequent"), [(40, 1 << 20), (40, 3), (40, 0), (0, 10)]
)
def test_unigram_scores_match_smoothing_formula_for_any_frequent_word_limit(
    spark, learned, max_frequent
):
    rows = [
        *make_edge_case_rows(),
        *((n, f"{generate_sentences(n, 3)} Rare{n % 35}") for n in range(50)),
    ]
    counts = Counter(
        word for _, text in rows[:learned] for word in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs_df = make_docs_df(spark, [(*row, row[1]) for row in rows], "original")
    unigram_model = count_words(make_docs_df(spark, rows[:learned]), max_frequent)
    scored_rows = unigram_model.score(
        with_extra_columns(docs_df, "n_known", "_row")
    ).collect()
    assert len(scored_rows) == len(rows) and extra_columns_preserved(scored_rows)
    for row in scored_rows:
        token_counts = [counts[word] for word in [*words_of(row.original), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            abs=1e-6,
        )
