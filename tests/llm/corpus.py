"""Small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "block",
    "count",
    "row",
    "start",
    "words",
    "digest",
    "node",
    "item",
    "cell",
    "tilt",
    "_key",
    "_salt",
    "_row",
    "_doc",
    "_host",
    "_item",
    "_place",
    "_source",
    "_prediction",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\f",
    "one",
    "Two words",
    "no\xa0break\x1cin\x85here",
    "É é 語 🙂",
)


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df) -> None:
    values = (
        df.selectExpr(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert values == [("mine",) * len(CONFLICTING_COLUMNS)]


def make_invalid_vectors(dimension: int) -> list[list | None]:
    ones = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *ones],
        [np.nan, *ones],
        [-np.inf, *ones],
    ]
