"""Scoring documents for toxicity with a recurrent network over words and their characters.

The network reads every overlapping window of a text, and the logits of the few worst are added. One
doubtful word then counts for less than several, and an abusive passage is not diluted by a long
document. Labels are known only for whole texts, so training picks those windows anew every round.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    lengths_to_offsets,
    row_change_mask,
    group_rows,
    hash_windows,
    lengths_to_segment_ids,
    slices_by_weight,
)
from hazecast.llm.frames import broadcast_model
from hazecast.llm.gru import ForwardPass, Weights, sigmoid
from hazecast.llm.texts import TextColumn, text_slices
from hazecast.llm.word_features import WORD_BIT, Features, Vocabulary, WordSequences
from hazecast.models.adam import Adam

TOXICITY_THRESHOLD = 0.7

_STRIDE, _MARGIN, _WORST_WINDOWS = 24, 4, 4
_WORD_INPUTS, _CHARACTER_INPUTS, _UNITS = 8, 8, 8
_SCORING_BATCH_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1024
_WORDS_PER_BATCH = 200_000


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """The sample is at most ``examples_per_label`` texts of at most ``longest_example`` bytes.

    The vocabulary is up to ``features`` words and n-grams whose lean to toxic texts has a
    log-likelihood ratio of ``least_evidence``. With any others the network memorizes its sample.
    Training has one round for each of the ``learning_rates``.
    """

    examples_per_label: int = 1500
    longest_example: int = 16_000
    features: int = 16_384
    least_evidence: float = 5.0
    learning_rates: tuple[float, ...] = (0.02, 0.02, 0.01, 0.005, 0.002)
    steps_per_round: int = 50
    batch: int = 64
    dropout: float = 0.2
    penalty: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A word's input is its own embedding beside the sum of those of its character n-grams."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: TextColumn) -> np.ndarray:
        """The probability that each text is toxic."""
        logits = [np.empty(0)]
        for part in text_slices(texts, _SCORING_BATCH_BYTES):
            sequences = WordSequences(part)
            windows, counts = sequences.windows(_STRIDE, _MARGIN)
            each = self.read(sequences.features.within(self.vocabulary), windows)
            logits.append(each[_top_scoring_windows(each, counts)].sum(axis=0))
        return sigmoid(np.concatenate(logits))

    def read(self, features: Features, windows: np.ndarray) -> np.ndarray:
        """The logit of every window."""
        owners = lengths_to_segment_ids(np.diff(features.bounds))
        inputs = self.embed(owners, features.values, len(features.bounds))
        parts = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        readings = (
            ForwardPass(self.weights, inputs[part].mT, _MARGIN) for part in parts
        )
        return np.concatenate([reading.logits for reading in readings])

    def embed(self, owners: np.ndarray, features: np.ndarray, words: int) -> np.ndarray:
        """Add up the embeddings of each word's features, as words x inputs."""
        sums = [
            np.bincount(owners, column[features], words) for column in self.embeddings.T
        ]
        return np.stack(sums, axis=1, dtype=np.float32)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents that have a 0 or 1 in ``labels.toxic``.

    A seeded hash draws the sample, and only texts enter the model. Null ids and labels are ignored,
    and an id with both labels is toxic. Unless the sample has both labels, the model gives every
    text 0.5.
    """
    limit = training.examples_per_label
    lot = F.xxhash64(F.lit(training.seed), "doc_id")
    labelled = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labelled = labelled.agg(F.max("toxic").alias("toxic"))
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "semi")
    clean, toxic = (
        labelled.filter(F.col("toxic") == n).orderBy(lot).limit(limit) for n in (0, 1)
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    texts = texts.filter(F.octet_length("text") <= training.longest_example)
    sample = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    sample = sample.orderBy(lot, "text").limit(2 * limit).toArrow()
    return train(sample["text"], sample["toxic"].to_numpy() == 1, training)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """From 0 to 1, how likely ``text`` is toxic. All of a text is read, whatever its length.

    A null or empty text is scored as a window of unknown words. The score depends on the text
    alone, so ids, repeated rows and other columns do not matter. The model's size is fixed by the
    training settings.
    """
    shared = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(shared.value.score(texts)) for texts in batches)

    return score(F.make_valid_utf8(docs["text"]))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    return docs.filter(toxicity_score(docs, model) < threshold)


def train(
    texts: TextColumn, is_toxic: np.ndarray, training: ToxicityTrainingSettings
) -> ToxicityModel:
    """Fit the network to texts in memory."""
    random = np.random.default_rng(training.seed)
    sequences = WordSequences(texts)
    used = _deduplicate_examples(sequences, is_toxic)
    vocabulary = _choose_vocabulary(sequences, used, is_toxic, training)
    is_word_input = np.arange(_WORD_INPUTS + _CHARACTER_INPUTS) < _WORD_INPUTS
    is_own_input = (vocabulary.keys >= WORD_BIT)[:, None] == is_word_input
    model = ToxicityModel(
        vocabulary,
        np.zeros(is_own_input.shape, np.float32),
        Weights.draw(len(is_word_input), _UNITS, random),
    )
    if len(np.unique(is_toxic)) < 2:
        return model

    features = sequences.features.within(vocabulary)
    padded = Features(features.values, np.append(features.bounds, features.bounds[-1]))
    windows, counts = sequences.windows(_STRIDE, _MARGIN)
    by_label = [used[~is_toxic[used]], used[is_toxic[used]]]
    arrays = (model.embeddings, *model.weights)
    # Until the network has an opinion, the windows with the most known features are the worst.
    known = np.diff(padded.bounds)[windows].sum(axis=0)
    for done, learning_rate in enumerate(training.learning_rates):
        optimizers = [Adam(array, learning_rate) for array in arrays]
        worst = _top_scoring_windows(
            model.read(features, windows) if done else known, counts
        )
        for _ in range(training.steps_per_round):
            chosen = np.concatenate(
                [random.choice(rows, training.batch // 2) for rows in by_label]
            )
            batch = windows[:, worst[:, chosen].ravel()]
            d_embeddings, d_weights = _compute_gradients(
                model, padded, batch, is_toxic[chosen], training.dropout, random
            )
            d_embeddings = (
                d_embeddings * is_own_input + training.penalty * model.embeddings
            )
            for optimizer, gradient in zip(optimizers, (d_embeddings, *d_weights)):
                optimizer.step(gradient)
    return model


def _top_scoring_windows(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each text's windows of highest logit, as ranks x texts. The padding window fills up."""
    order = np.append(
        np.lexsort([-logits[:-1], lengths_to_segment_ids(counts)]), len(logits) - 1
    )
    ranks = np.arange(_WORST_WINDOWS)[:, None]
    return order[np.where(ranks < counts, lengths_to_offsets(counts)[:-1] + ranks, -1)]


def _compute_gradients(
    model: ToxicityModel,
    features: Features,
    windows: np.ndarray,
    is_toxic: np.ndarray,
    dropout: float,
    random: np.random.Generator,
) -> tuple[np.ndarray, Weights]:
    """The gradients of a batch's cross-entropy. Dropping features mimics words never seen."""
    owners, numbers = features.of(windows.ravel())
    is_kept = random.random(len(numbers)) >= dropout
    owners = owners[is_kept]
    numbers = numbers[is_kept]
    inputs = model.embed(owners, numbers, windows.size).reshape(*windows.shape, -1)
    reading = ForwardPass(model.weights, inputs.mT, _MARGIN)
    errors = sigmoid(reading.logits.reshape(_WORST_WINDOWS, -1).sum(axis=0)) - is_toxic
    d_weights, d_inputs = reading.gradients(
        np.tile(errors / len(errors), _WORST_WINDOWS)
    )
    d_embeddings = np.zeros_like(model.embeddings)
    np.add.at(d_embeddings, numbers, d_inputs.mT.reshape(windows.size, -1)[owners])
    return d_embeddings, d_weights


def _deduplicate_examples(sequences: WordSequences, is_toxic: np.ndarray) -> np.ndarray:
    """One text per label and MinHash, or every word of a much-copied text would seem telling."""
    shingles = np.append(hash_windows(sequences.hashes, 5), np.full(5, WORD_BIT))
    return group_rows(np.minimum.reduceat(shingles, sequences.bounds[:-1]), is_toxic)[0]


def _choose_vocabulary(
    sequences: WordSequences,
    used: np.ndarray,
    is_toxic: np.ndarray,
    training: ToxicityTrainingSettings,
) -> Vocabulary:
    keys, numbers = np.unique(sequences.features.values, return_inverse=True)
    features = Features(numbers, sequences.features.bounds)
    words = Features(sequences.words, sequences.bounds)
    texts, toxic = np.zeros((2, len(keys)))
    for part in slices_by_weight(np.diff(sequences.bounds)[used], _WORDS_PER_BATCH):
        rows, own_words = words.of(used[part])
        places, own = features.of(own_words)
        pairs = np.sort(rows[places] * len(keys) + own)
        rows, own = np.divmod(pairs[row_change_mask(pairs)], len(keys))
        texts += np.bincount(own, minlength=len(keys))
        toxic += np.bincount(own, is_toxic[used[part]][rows], len(keys))

    def surprise(seen: np.ndarray) -> np.ndarray:
        expected = texts * (seen.sum() + 1) / (texts.sum() + 2)
        return seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))

    leans_toxic = toxic * texts.sum() > texts * toxic.sum()
    evidence = np.where(leans_toxic, surprise(toxic) + surprise(texts - toxic), 0)
    telling = np.argsort(-evidence, kind="stable")[: training.features]
    return Vocabulary(keys[telling[evidence[telling] >= training.least_evidence]])
