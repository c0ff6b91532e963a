"""Tests for language identification, using three synthetic languages with partly shared syllables."""

import random

import numpy as np
import pytest

from sheafmill.llm import language
from sheafmill.llm.language import (
    TrainingConfig,
    identify_languages,
    hash_subwords,
    train_language_model,
)
from sheafmill.sources.inputs import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka mi to ra su en",
    "bb": "ka mi or sch ül en",
    "cc": "ka ra é ou que en",
}
SMALL_TRAINING_CONFIG = TrainingConfig(max_examples=600, steps=600)


def random_sentence(rng: random.Random, lang: str, num_words: int) -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def examples(
    seed: int, num_words: int, counts=(900, 200, 100)
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    langs = np.repeat(list(SYLLABLES), counts).tolist()
    return [(random_sentence(rng, lang, num_words), lang) for lang in langs]


@pytest.fixture(scope="module")
def model(spark):
    invalid = [(None, "aa"), ("123 !", "dd"), ("kami", None)]
    return train_language_model(
        create_literal_df(spark, examples(0, 40) + invalid, LABELLED_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )


def test_held_out_texts_are_classified_correctly_and_not_rejected(table, model):
    predictions_df = identify_languages(
        table(LABELLED_SCHEMA, *examples(1, 15, (200, 200, 200))), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert predictions_df.filter("lang = lang_pred AND NOT rejected").count() >= 594


def test_scores_are_calibrated_and_rejection_removes_most_errors(model):
    predictions = [
        (*model.predict(text), lang) for text, lang in examples(2, 1, (700, 700, 700))
    ]
    is_correct = np.array([predicted == lang for predicted, _, lang in predictions])
    scores = np.array([score for _, score, _ in predictions])
    assert is_correct.mean() < 0.9 and abs(scores.mean() - is_correct.mean()) < 0.1
    assert is_correct[scores >= 0.6].mean() > is_correct[scores < 0.6].mean() + 0.25


def test_training_is_invariant_to_row_order_and_duplicates(table, model):
    rows = examples(0, 40)
    reordered_df = table(LABELLED_SCHEMA, *rows[::-1], *rows[:1] * 500).repartition(7)
    retrained_model = train_language_model(reordered_df, SMALL_TRAINING_CONFIG)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_samples_beyond_prefix_of_texts_without_spaces(table):
    prefix = "zw" * SMALL_TRAINING_CONFIG.example_characters
    train_rows, test_rows = (
        [
            (text.replace(" ", ""), lang)
            for text, lang in examples(seed, 600, (40, 40, 40))
        ]
        for seed in (4, 5)
    )
    train_df = table(
        LABELLED_SCHEMA, *((prefix + text, lang) for text, lang in train_rows)
    )
    trained_model = train_language_model(train_df, SMALL_TRAINING_CONFIG)
    assert [trained_model.predict(text)[0] for text, _ in test_rows] == [
        lang for _, lang in test_rows
    ]


def test_handles_edge_case_and_very_long_texts(table, model):
    rng = random.Random(3)
    mostly_bb_text = (
        f"{random_sentence(rng, 'aa', 20_000)} {random_sentence(rng, 'bb', 150_000)}"
    )
    texts = [None, "", " \n", "12 + 3 = _ ½ 🙂", mostly_bb_text, mostly_bb_text]
    predictions_df = identify_languages(
        with_conflicting_columns(table("text string", *zip(texts))), model
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "rejected"),
        [("und", True)] * 4 + [("bb", False)] * 2,
    )
    assert_conflicting_columns_preserved(predictions_df)
    assert (
        get_physical_plan(predictions_df.filter("NOT rejected")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_chunked_hashing_preserves_all_subwords(monkeypatch):
    text = random_sentence(random.Random(4), "cc", 50)
    expected = np.concatenate(list(hash_subwords(text, 16)))
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert sorted(np.concatenate(list(hash_subwords(text.upper(), 16)))) == sorted(
        expected
    )
    assert sum(map(len, hash_subwords("ab, c", 16))) == len(
        "_a ab b_ _ab ab_ _ab_ _c c_ _c_".split()
    )


def test_trains_on_empty_or_single_language_input(table):
    assert train_language_model(table(LABELLED_SCHEMA)).predict("kami") == ("und", 0.0)
    assert train_language_model(table(LABELLED_SCHEMA, ("to", "aa"))).predict(
        "kami"
    ) == ("aa", 1.0)
