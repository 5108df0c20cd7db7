"""Language identification by averaging a GRU's per-byte predictions over each document."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm import gru
from kithgraph.llm.documents import doc_id, sample_per_label, text_bytes
from kithgraph.llm.tasks import map_text_to_columns

UNDETERMINED = "und"
# Texts are split into consecutive windows of this many bytes for both training and inference.
WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96
_PREDICTION_SCHEMA = "lang_pred string, score double, probabilities array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted ``languages`` and GRU weights with one output class per language."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return mean per-byte probabilities with shape (texts, languages). Empty texts get all zeros."""
        totals = np.zeros((len(texts), len(self.languages)))
        windows, text_indices = _split_into_windows(texts if self.languages else [])
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            probs = gru.predict_position_probabilities(
                self.weights, np.ascontiguousarray(windows[batch].T, np.intp)
            )
            np.add.at(totals, text_indices[batch], probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def predict(
        self, texts: Sequence[bytes]
    ) -> tuple[list[str], list[float], list[list[float]]]:
        """Return each text's predicted language, its probability, and the probabilities of all languages."""
        probs = (
            self.probabilities(texts)
            * np.array([[_has_letter(text)] for text in texts])
        ).tolist()
        scores = [max(row, default=0.0) for row in probs]
        labels = [
            self.languages[row.index(score)] if score else UNDETERMINED
            for row, score in zip(probs, scores)
        ]
        return labels, scores, probs


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased windows, one per row, and the index of each window's source text."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)
    padded = np.full(counts.sum() * WINDOW_BYTES, gru.PAD, np.uint16)
    for text, start in zip(texts, (np.cumsum(counts) - counts) * WINDOW_BYTES):
        padded[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return padded.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = 1_000,
    windows_per_language: int = 8_000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, with ``hidden_size`` units per direction.

    The training set is capped at ``documents_per_language`` distinct texts and ``windows_per_language``
    windows sampled from anywhere in those texts. Each batch samples the languages uniformly. Rows with a
    null language or no letters are excluded; if no rows remain, the model has no languages. Increase
    ``hidden_size`` and ``steps`` when training on more languages.
    """
    valid_rows = labelled.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).filter(F.col("text").rlike(r"\p{L}"))

    def split_texts(texts: list[bytes]) -> list:
        return [
            [
                [
                    text[start : start + WINDOW_BYTES]
                    for start in range(0, len(text), WINDOW_BYTES)
                ]
                for text in texts
            ]
        ]

    windowed = map_text_to_columns(
        sample_per_label(valid_rows, documents_per_language),
        split_texts,
        "windows array<binary>",
    )
    sampled = sample_per_label(
        windowed.select("label", F.explode("windows").alias("text")),
        windows_per_language,
    )
    examples = sorted((row.label, bytes(row.text)) for row in sampled.collect())

    languages, offsets, counts = np.unique(
        [label for label, _ in examples], return_index=True, return_counts=True
    )
    windows, _ = _split_into_windows([window for _, window in examples])
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        return (
            np.ascontiguousarray(
                windows[offsets[labels] + rng.integers(counts[labels])].T, np.intp
            ),
            labels,
        )

    weights = gru.init_weights(hidden_size, len(languages), rng)
    if len(languages) > 1:
        gru.train(weights, sample_batch, steps, rate=0.06)
    return LanguageModel(tuple(map(str, languages)), weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and the per-language ``probabilities`` for each row.

    Texts are never truncated. Null texts and texts without letters are `UNDETERMINED` with score 0, as are
    all texts if the model has no languages. Ties are broken alphabetically by language. Rows are classified
    independently, so null ids and duplicate rows are preserved.
    """
    return map_text_to_columns(
        documents.select(doc_id(), text_bytes()), model.predict, _PREDICTION_SCHEMA
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. Edge cases are handled as in `identify_languages`, so null texts and texts
    without letters are always dropped.
    """
    # Blank the text inside the row struct so it is serialized to Python only once.
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    predictions = map_text_to_columns(
        documents.select(row_struct, text_bytes()),
        model.predict,
        _PREDICTION_SCHEMA,
        keep_text=True,
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    filtered = predictions.filter(
        is_target_language & (F.col("score") > 0) & (F.col("score") >= min_score)
    )
    return filtered.select(
        F.col("row").withField("text", F.col("text").cast("string")).alias("row")
    ).select("row.*")
