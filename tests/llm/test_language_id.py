"""Language identification tests using synthetic languages built from random syllables."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_extra_columns,
)
from tripflow.llm.language_id import train_language_centroids

SYLLABLES = {
    "north": "ka ri to nu se mi ko ta",
    "south": "el lo an que es do ra ci",
    "east": "да не ко ри на по ст ов",
    "east in latin": "sch ung ver ein ach ber keit",
    "foreign": "αλ φα το νη κο ρι",
    "foreign in latin": "zyx wyj fyp jyx pyw",
}


def generate_text(language: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    known_languages = list(SYLLABLES)[:4]
    rows = [
        (
            n,
            generate_text(known_languages[n % 4], n, 3 + n % 90),
            known_languages[n % 4].split()[0],
        )
        for n in range(800)
    ]
    rows += [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text("foreign", 0), None),
        rows[0],
    ]
    return train_language_centroids(
        with_extra_columns(make_docs_df(spark, rows, "lang"), "draw", "score"),
        sample_size=120,
    )


def test_identifies_language_of_unseen_texts_in_each_script(spark, model):
    known_languages = list(SYLLABLES)[:4]
    rows = [
        (
            n,
            generate_text(known_languages[n % 4], -n, 4 + n % 300).upper(),
            known_languages[n % 4].split()[0],
        )
        for n in range(1000, 1400)
    ]
    rows.append(
        (
            0,
            generate_text("north", 0, 300) + " " + generate_text("south", 0, 200_000),
            "south",
        )
    )
    predictions = model.identify(make_docs_df(spark, rows, "truth")).collect()
    assert all(
        row.lang_pred == row.truth and 0 < row.score <= 1 and not row.rejected
        for row in predictions
    )
    assert model.languages.count("east") >= 2 and set(model.languages) == {
        "north",
        "south",
        "east",
    }
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_unknown_languages_are_rejected(spark, model):
    rows = [
        (n, generate_text(language, n))
        for n in range(20)
        for language in ("foreign", "foreign in latin")
    ]
    predictions = model.identify(make_docs_df(spark, rows)).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in predictions)


def test_handles_edge_case_rows(spark, model):
    predictions = model.identify(
        with_extra_columns(make_docs_df(spark, make_edge_case_rows()), "score", "lang")
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and extra_columns_preserved(
        predictions
    )
    for row in predictions:
        assert row.n_letters == sum(map(str.isalpha, row.text or ""))
        assert (row.lang_pred == "und") == (row.n_letters == 0)
        assert row.n_letters or (row.score == 0 and row.rejected)
    assert model.identify(make_docs_df(spark, [])).collect() == []


def test_model_trained_on_unlabeled_data_rejects_only_texts_without_letters(spark):
    docs_df = make_docs_df(spark, [(1, "some words", None), (2, "42", None)], "lang")
    predictions_df = (
        train_language_centroids(docs_df)
        .identify(docs_df)
        .select("lang_pred", "score", "rejected")
    )
    assert predictions_df.collect() == [("und", 0, False), ("und", 0, True)]


def test_training_raises_on_too_many_labels(spark):
    with pytest.raises(ValueError):
        train_language_centroids(
            make_docs_df(spark, [(n, "text", str(n)) for n in range(300)], "lang")
        )
