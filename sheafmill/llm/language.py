"""Language identification with averaged hashed subword embeddings (Joulin et al., EACL 2017).

The character n-grams of a text's words are hashed into rows of an embedding table. Their mean
goes through a linear softmax. Training is stochastic gradient descent on a bounded sample. Part
of it is set aside to calibrate the probabilities, so that a threshold on them means what it says.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
)

from sheafmill.llm.rows import map_rows, uniform
from sheafmill.operators.groups import first_rows_per_key
from sheafmill.sources.names import unique_column_name

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_CHARACTERS_AT_ONCE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_CALIBRATION = 8
_SEGMENT_CHARACTERS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """How a model is trained.

    The sample holds at most `max_examples` texts, shared equally among the languages, each as at
    most `example_characters` in short stretches spaced evenly over the whole text.
    """

    max_examples: int = 8000
    example_characters: int = 512
    bucket_bits: int = 16
    dimensions: int = 16
    steps: int = 1500
    batch_size: int = 16
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier.

    The logits of a text of n subwords are scaled by `sharpness` * n / (n + `doubt`), because a
    mean of few subwords says less than one of many.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the likeliest language of the whole text and its probability."""
        mean, count = self.embed(text or "")
        if not count or not self.languages:
            return UNDETERMINED, 0.0
        chances = self.probabilities(mean, count)
        return self.languages[chances.argmax()], float(chances.max())

    def embed(self, text: str) -> tuple[np.ndarray, int]:
        """Return the mean embedding of the text's subwords, and their number."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in hash_subwords(text, len(self.embeddings).bit_length() - 1):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / max(count, 1), count

    def probabilities(self, means: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return the probability of each language, from mean embeddings of `counts` subwords."""
        return _softmax(
            means @ self.output * (self.sharpness * counts / (counts + self.doubt))
        )


def train_language_model(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Learn from rows of (text, lang); those with a null `lang` or without a letter are ignored.

    The model depends on the rows but not on their order, and repeated rows count once. Without
    any usable row it knows no language and calls every text undetermined.
    """
    sample = _sample_examples(labelled, training)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = sample["text"].to_numpy()
    random = np.random.default_rng(training.seed)
    model = LanguageModel(
        languages.tolist(),
        embeddings=np.zeros((2**training.bucket_bits, training.dimensions), np.float32),
        output=random.normal(size=(training.dimensions, len(languages))).astype(
            np.float32
        ),
    )
    # Ranks count from 1 within each language, so every language keeps examples to learn from.
    set_aside = sample["row_no"].to_numpy() % _EXAMPLES_PER_CALIBRATION == 0
    if len(languages) > 1:
        _run_sgd(model, texts[~set_aside], labels[~set_aside], training, random)
    if len(languages) > 1 and set_aside.any():
        model = _calibrate(model, texts[set_aside], labels[set_aside])
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, from `text` alone.

    A text is rejected if its score is below `min_score`. One that is null or has no letter is
    "und" with score 0. Nothing is shuffled, and long texts are read a stretch at a time.
    """

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"language": pa.string(), "score": pa.float64()})
        return pa.array([model.predict(text.as_py()) for text in texts], kind)

    name = unique_column_name("prediction", documents)
    language = col(name)["language"]
    score = col(name)["score"]
    # Marked so, the function is not run a second time for a filter on its result.
    predicted = documents.withColumn(
        name, predict.asNondeterministic()(make_valid_utf8("text"))
    )
    results = {"lang_pred": language, "score": score, "rejected": score < min_score}
    return predicted.withColumns(results).drop(name)


def hash_subwords(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the buckets of the 2- to 4-grams of each lower-cased run of letters and its ends."""
    padded = f" {unicodedata.normalize('NFC', text).lower()}{' ' * (_MAX_SUBWORD_LENGTH - 1)}"
    for start in range(0, len(padded) - _MAX_SUBWORD_LENGTH + 1, _CHARACTERS_AT_ONCE):
        stretch = padded[start : start + _CHARACTERS_AT_ONCE + _MAX_SUBWORD_LENGTH - 1]
        codes = np.frombuffer(stretch.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(codes.view("<U1"))
        codes, size = codes * is_letter, len(codes) - _MAX_SUBWORD_LENGTH + 1
        hashes = (codes[:size] + 1) * _HASH_MULTIPLIER
        found = []
        in_one_word = is_letter[:size] | is_letter[1 : size + 1]
        for last in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ codes[last : size + last]
            ) * _HASH_MULTIPLIER
            found.append(hashes.compress(in_one_word))
            in_one_word = in_one_word & is_letter[last : size + last]
        yield np.concatenate(found) >> (32 - bucket_bits)


def _sample_examples(labelled: DataFrame, training: TrainingConfig) -> pa.Table:
    """Collect (lang, row_no, text) for a bounded number of excerpts of each language."""
    usable = (
        labelled.select("lang", "text").filter(col("text").rlike(r"\p{L}")).dropna()
    )
    draw = uniform(training.seed, "text").alias("draw")
    most = training.max_examples
    sizes = usable.groupBy("lang").agg(approx_count_distinct(draw)).take(most + 1)
    if len(sizes) > most:
        raise ValueError("There are more languages than max_examples")
    quota = most // max(len(sizes), 1)
    shares = [
        lit(value)
        for lang, size in sizes
        for value in (lang, (1.2 * quota + 30) / size)
    ]
    drawn = usable.select("lang", draw, make_valid_utf8("text"))
    if sizes:
        drawn = drawn.filter(col("draw") < create_map(*shares)[col("lang")])

    def excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, turn, text in rows:
            excerpt = _extract_excerpt(text, training.example_characters)
            if any(map(str.isalpha, excerpt)):
                yield lang, turn, excerpt

    found = map_rows(drawn, excerpts, "lang string, draw double, text string")
    chosen = first_rows_per_key(found.distinct(), ["lang"], ["draw"], quota)
    return chosen.toArrow().sort_by([("lang", "ascending"), ("row_no", "ascending")])


def _extract_excerpt(text: str, characters: int) -> str:
    """Return at most so many characters, in stretches from the text's start to its end.

    Stretches are placed by characters, because not every script puts spaces between its words.
    """
    text = " ".join(text.split())
    if len(text) <= characters:
        return text
    count = -(-characters // _SEGMENT_CHARACTERS)
    width = (characters + 1) // count - 1
    starts = np.linspace(0, len(text) - width, count, dtype=int)
    return " ".join(text[start : start + width] for start in starts)


def _run_sgd(
    model: LanguageModel,
    texts: Sequence[str],
    labels: np.ndarray,
    training: TrainingConfig,
    random: np.random.Generator,
) -> None:
    """Train the model's tables in place.

    Each step sees a few examples through a random handful of their subwords, which teaches the
    model to judge short texts as well. All languages are drawn equally often.
    """
    bags = [
        np.concatenate(list(hash_subwords(text, training.bucket_bits)))
        for text in texts
    ]
    pool = np.concatenate(bags)
    sizes = np.array([len(bag) for bag in bags])
    starts = sizes.cumsum() - sizes
    chance = 1 / np.bincount(labels)[labels]
    shape = training.steps, training.batch_size
    for step, batch in enumerate(
        random.choice(len(bags), shape, p=chance / chance.sum())
    ):
        seen = 2 ** random.integers(3, 7)
        places = random.integers(sizes[batch, None], size=(len(batch), seen))
        buckets = pool[starts[batch, None] + places]
        means = model.embeddings[buckets].mean(axis=1)
        error = _softmax(means @ model.output)
        error[np.arange(len(batch)), labels[batch]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        per_subword = (error @ model.output.T / np.float32(seen)).repeat(seen, axis=0)
        cells = buckets.reshape(-1, 1) * training.dimensions + np.arange(
            training.dimensions
        )
        np.subtract.at(model.embeddings.reshape(-1), cells.ravel(), per_subword.ravel())
        model.output[:] -= means.T @ error / len(batch)


def _calibrate(
    model: LanguageModel, texts: Sequence[str], labels: np.ndarray
) -> LanguageModel:
    """Choose the scaling with the least log loss on unseen texts, whole and cut to a few words."""
    cuts = (1, 3, 9, None)
    means, counts = zip(
        *(model.embed(" ".join(text.split()[:n])) for text in texts for n in cuts)
    )
    means, counts = np.stack(means), np.maximum(counts, 1)[:, None]
    truth = np.arange(len(means)), labels.repeat(len(cuts))

    def loss(candidate: LanguageModel) -> float:
        return -np.log(candidate.probabilities(means, counts)[truth] + 1e-6).mean()

    grid = product(np.geomspace(0.125, 8, 19), (0, 4, 16, 64, 256))
    return min(
        (replace(model, sharpness=s, doubt=doubt) for s, doubt in grid), key=loss
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
