"""Language identification using averaged subword embeddings (Joulin et al., "Bag of tricks").

Each text is represented by the mean embedding of its words' hashed character n-grams and classified by a linear
softmax layer. The model is trained with stochastic gradient descent on a bounded sample and calibrated on a
held-out part of that sample. Inference is a single pass over the full texts and needs no shuffle.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit, xxhash64

from clickmill.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    combine_hashes,
    to_numpy_arrays,
    map_texts,
    broadcast_with_code,
)
from clickmill.llm.rows import with_struct_fields

UNDETERMINED_LANGUAGE = "und"

NUM_BUCKETS = 1 << 18
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
MAX_LANGUAGES = 1_000

# Training uses each sampled document in full, plus one passage of each of these lengths to cover short texts.
PASSAGE_LENGTHS = (12, 40, 120, 400)
# Every Nth sampled document is held out for calibration.
CALIBRATION_STRIDE = 5
# Label noise: the approximate fraction of passages (quotations, boilerplate) not in their document's language.
FOREIGN_PASSAGE_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. :data:`NUM_BUCKETS` and :data:`EMBEDDING_DIM` bound its size at 17 MB.

    Attributes:
        languages: sorted class labels.
        embeddings: one row per dimension, one column per hash bucket.
        weights: the linear layer, one row per dimension and one column per language.
        is_known: mask of the buckets seen in training.
        sharpness, growth: logits are multiplied by ``sharpness * subwords ** growth``, so that
            longer texts can yield more confident predictions.
        min_score: predictions with a lower calibrated probability are rejected.
        min_known_share: texts with a lower fraction of known subwords (e.g. an unseen script) are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    is_known: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_known_share: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits, subword count and fraction of known subwords."""
        words = EncodedWords.of(texts)
        word_indices, buckets = _hash_subwords(words.vocabulary)
        text_indices = words.owners()

        def sum_per_text(bucket_values: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(
                word_indices,
                None if bucket_values is None else bucket_values[buckets],
                len(words.vocabulary),
            )
            return np.bincount(text_indices, word_sums[words.codes], len(texts))

        subword_counts = sum_per_text(None)
        means = np.stack(
            [sum_per_text(row) for row in (*self.embeddings, self.is_known)], axis=1
        )
        means = means / np.maximum(subword_counts, 1)[:, None]
        return means[:, :-1] @ self.weights, subword_counts, means[:, -1]

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * subword_counts[:, None] ** self.growth
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        is_accepted = np.zeros(len(texts), bool)
        if self.languages:
            logits, subword_counts, known_fractions = self.logits(texts)
            probs = self.probabilities(logits, subword_counts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_ids = np.where(has_letter, probs.argmax(axis=1), -1)
            scores = has_letter * probs.max(axis=1)
            is_accepted = (
                has_letter
                & (scores >= self.min_score)
                & (known_fractions >= self.min_known_share)
            )
        labels = pa.array(
            np.array([*self.languages, UNDETERMINED_LANGUAGE], object)[label_ids],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [labels, scores, ~is_accepted], ["lang_pred", "score", "rejected"]
        )


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using only each row's full text.

    Rejected texts still get their most likely language, with ties broken by label sort order. Texts that are
    null or contain no letters are rejected with ``und`` and score 0, as are all texts if the model has no
    languages. Returns one row per input row, including duplicates. Other columns are preserved, except that
    output columns overwrite existing ones.
    """
    broadcast_model = broadcast_with_code(documents_df.sparkSession, model)
    result_schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        documents_df,
        map_texts(
            lambda texts: broadcast_model.value.predict(texts),
            result_schema,
            col(text_col),
        ),
    )


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_documents: int = 5_000,
    min_score: float = 0.6,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the full texts of at most ``max_documents`` rows, with an equal quota per language.

    Executors reduce each text to subword bucket counts, whose size is bounded regardless of text length.
    The model rejects predictions with a calibrated probability below ``min_score``. Rows with no label or no
    letters are dropped, and texts are deduplicated. If no rows remain, the model has no languages.
    The result does not depend on the input partitioning.
    """
    non_null_df = labelled_df.select(
        col(text_col).alias("text"), col(label_col).cast("string").alias("label")
    ).dropna()
    samples = _sample_documents(
        non_null_df.where(col("text").rlike(r"\p{L}")), max_documents, seed
    )
    languages = tuple(sorted(samples))
    train_documents = []
    train_passages = []
    calibration_passages = []
    for label_id, language in enumerate(languages):
        for position, (packed_bag, passages) in enumerate(samples[language], 1):
            (
                train_passages
                if position % CALIBRATION_STRIDE
                else calibration_passages
            ).extend((passage, label_id) for passage in passages)
            train_documents += (
                [(packed_bag, label_id)] if position % CALIBRATION_STRIDE else []
            )
    model = _train_sgd(
        languages, train_passages, train_documents, epochs, np.random.default_rng(seed)
    )
    return replace(
        _calibrate(model, calibration_passages) if calibration_passages else model,
        min_score=min_score,
    )


def _sample_documents(
    df: DataFrame, max_documents: int, seed: int
) -> dict[str, list[tuple[bytes, list[str]]]]:
    """Return the packed subword counts and passages of each sampled document, grouped by language."""
    label_counts = (
        df.groupBy("label")
        .agg(approx_count_distinct("text").alias("texts"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if label_counts.num_rows > MAX_LANGUAGES:
        raise ValueError(f"the label column holds more than {MAX_LANGUAGES} languages")

    def extract_features(texts: pa.Array) -> pa.Array:
        packed_bags = pa.array(
            [_pack_bag(*bag) for bag in _build_subword_bags(texts)], pa.binary()
        )
        passages = pa.array(
            [_sample_passages(text, seed) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        return pa.StructArray.from_arrays(
            [packed_bags, passages], ["counts", "passages"]
        )

    uniform_hash = xxhash64(lit(seed), "text") / 2.0**64 + 0.5
    sampled_df = (
        df.join(broadcast(df.sparkSession.createDataFrame(label_counts)), "label")
        .withColumn("place", uniform_hash * col("texts"))
        .where(col("place") <= max_documents / max(label_counts.num_rows, 1))
        .select(
            "place",
            "label",
            map_texts(
                extract_features, "counts binary, passages array<string>", col("text")
            ),
        )
        .distinct()
    )
    samples = {}
    for _, language, features in (
        sampled_df.orderBy("place", "label").limit(max_documents).collect()
    ):
        samples.setdefault(language, []).append(features)
    return samples


def _sample_passages(text: str, seed: int) -> list[str]:
    """Sample passages at random offsets in the text, dropping partial words at either end."""
    rng = random.Random(seed + len(text))
    passages = []
    for length in PASSAGE_LENGTHS:
        start = rng.randint(0, max(0, len(text) - length))
        words = text[start : start + length].split()
        passages.append(
            " ".join(
                words[start > 0 : len(words) - (start + length < len(text))] or words
            )
        )
    return passages


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram in the vocabulary.

    Letters are lowercased. All other characters become word boundaries, which n-grams may start or end on.
    """
    normalized_words = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " "), " "
    )
    padded_text = "".join(
        [f" {word} " for word in normalized_words.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_to_word = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(normalized_words).to_numpy() + 2
    )
    hashes = np.zeros(len(code_points), np.uint64)
    has_letter = np.zeros(len(code_points), bool)
    word_indices, buckets = [], []
    for offset in range(MAX_SUBWORD_LENGTH):
        last_chars = code_points[offset:]
        hashes = combine_hashes(hashes[: len(last_chars)], last_chars)
        has_letter = has_letter[: len(last_chars)] | (last_chars != ord(" "))
        is_subword = has_letter & (
            char_to_word[: len(last_chars)] == char_to_word[offset:]
        )
        word_indices.append(char_to_word[offset:][is_subword])
        buckets.append(hashes[is_subword].view(np.int64) & (NUM_BUCKETS - 1))
    return np.concatenate(word_indices), np.concatenate(buckets)


def _build_subword_bags(texts: pa.Array) -> list[np.ndarray]:
    """Return a two-row array for each text: its distinct buckets and the subword count in each."""
    words = EncodedWords.of(texts)
    word_indices, buckets = _hash_subwords(words.vocabulary)
    lengths = np.bincount(word_indices, minlength=len(words.vocabulary))
    buckets_by_word = to_numpy_arrays(
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            buckets[np.argsort(word_indices, kind="stable")],
        )
    )
    bags = []
    for start, stop in pairwise(words.bounds):
        text_buckets = np.concatenate(
            [buckets[:0], *(buckets_by_word[code] for code in words.codes[start:stop])]
        )
        bags.append(np.array(np.unique(text_buckets, return_counts=True), np.int32))
    return bags


def _pack_bag(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress a bag to about two bytes per bucket using delta-encoded buckets, byte shuffling and zlib."""
    values = np.append(np.diff(buckets, prepend=0), counts).astype("<u4")
    return zlib.compress(values.view("u1").reshape(-1, 4).tobytes("F"), 1)


def _unpack_bag(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = (
        np.frombuffer(zlib.decompress(packed), "u1")
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
        .reshape(2, -1)
    )
    return np.cumsum(deltas, dtype=np.int64), counts


def _train_sgd(
    languages: tuple[str, ...],
    passages: Sequence[tuple[str, int]],
    documents: Sequence[tuple[bytes, int]],
    epochs: int,
    rng: np.random.Generator,
    initial_learning_rate: float = 0.5,
    min_steps: int = 10_000,
) -> LanguageModel:
    """Minimise log loss with per-example SGD and a learning rate that decays linearly to zero."""
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (EMBEDDING_DIM, len(languages))).astype(np.float32)
    is_known = np.zeros(NUM_BUCKETS, bool)
    bags = _build_subword_bags(
        pa.array([passage for passage, _ in passages], pa.string())
    )
    examples = [*passages, *documents]
    num_epochs = max(epochs, min_steps // len(examples)) if examples else 1
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(num_epochs)]
    )
    for step, example_index in enumerate(shuffled_indices):
        content, label_id = examples[example_index]
        buckets, counts = (
            bags[example_index] if example_index < len(bags) else _unpack_bag(content)
        )
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights)
        label_confidence = (
            (1 - FOREIGN_PASSAGE_RATE)
            * error[label_id]
            / _label_probability(error[label_id], len(languages))
        )
        error[label_id] -= 1
        error *= (
            label_confidence
            * initial_learning_rate
            * (1 - step / len(shuffled_indices))
        )
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            weights @ error
        )
        weights -= mean_embedding[:, None] * error
        is_known[buckets] = True
    # Only the linear layer's column space affects the logits, so projecting onto it shrinks models with few languages.
    basis, weights = np.linalg.qr(weights)
    return LanguageModel(languages, basis.T @ embeddings.T, weights, is_known)


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[str, int]]
) -> LanguageModel:
    """Grid-search the temperature that minimises log loss on held-out passages, and set ``min_known_share``."""
    passages, label_ids = zip(*examples, strict=True)
    logits, subword_counts, known_fractions = model.logits(
        pa.array(passages, pa.string())
    )

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, subword_counts)[
            np.arange(len(label_ids)), label_ids
        ]
        return -np.log(_label_probability(probs, len(model.languages))).sum()

    grid = product(2 ** np.arange(-6, 2.5, 0.5), (0.25, 0.5, 0.75))
    model = min(
        (
            replace(model, sharpness=float(sharpness), growth=growth)
            for sharpness, growth in grid
        ),
        key=log_loss,
    )
    valid_fractions = known_fractions[subword_counts > 0] if subword_counts.any() else 0
    return replace(model, min_known_share=float(np.quantile(valid_fractions, 0.01)) / 2)


def _label_probability(passage_prob: np.ndarray, num_languages: int) -> np.ndarray:
    """Return the noise-adjusted probability of a document's label, given a passage's probability of that language."""
    return (
        1 - FOREIGN_PASSAGE_RATE
    ) * passage_prob + FOREIGN_PASSAGE_RATE / num_languages


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
