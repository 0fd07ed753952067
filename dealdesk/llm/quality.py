"""Classify document quality using gradient-boosted trees over document-level text statistics.

The model is trained on a bounded sample of labelled documents. Scoring reads each text once and needs no shuffle.
All features are derived from the text alone.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.llm.boosting import BoostingParams, Forest, fit_forest
from dealdesk.llm.common_words import COMMON_WORDS
from dealdesk.llm.frames import apply_row_udf, text_of
from dealdesk.operators.sampling import sample_rows
from dealdesk.operators.sizing import join_lookup
from dealdesk.session import materialize

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.3

# Character classes, looked up by Unicode category with a fallback to the category's first letter.
_CHARACTER_KINDS = (
    "upper",
    "letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_KIND_OF_CATEGORY = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

FEATURE_NAMES = (
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "byte_entropy",
    "characters",
    "words",
    "mean_word_length",
    "longest_word",
    "common_word_share",
    "alphabetic_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "sentence_ends_per_word",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    kind = _KIND_OF_CATEGORY.get(category) or _KIND_OF_CATEGORY.get(
        category[0], "other"
    )
    return _CHARACTER_KINDS.index("space" if character.isspace() else kind)


# Code points outside the Basic Multilingual Plane are clipped to U+FFFF, which is classified as "other".
_KIND_BY_CODE_POINT = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)


def document_statistics(text: str) -> list[float]:
    """Compute the feature vector in ``FEATURE_NAMES`` order. All values are finite, and all are 0 for empty text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind_counts = np.bincount(
        _KIND_BY_CODE_POINT.take(code_points, mode="clip"),
        minlength=len(_CHARACTER_KINDS),
    )
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8))
    byte_probs = byte_counts[byte_counts > 0] / byte_counts.sum()
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return [
        *(kind_counts / (len(text) or 1)),
        -byte_probs @ np.log2(byte_probs),
        len(text),
        len(words),
        sum(map(len, words)) / n_words,
        max(map(len, word_counts), default=0),
        sum(word_counts[word] for word in COMMON_WORDS.intersection(word_counts))
        / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
        sum(map(text.count, ".!?")) / n_words,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        sum(line[-1] in '.!?"' for line in lines) / n_lines,
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    At most ``training_rows`` labelled documents are sampled by a hash of their ID, so the model is independent of
    partitioning. Labels with a null ID, an invalid value or no matching document are ignored. Multiple labels for a
    document are averaged, and documents are deduplicated. With no valid labels, the model scores every text 0.5.
    """
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels_df = materialize(
        valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels_df = materialize(
        sample_rows(matched_labels_df, "doc_id", training_rows)
    )
    features_col = apply_row_udf(
        lambda: document_statistics, "array<double>", text_of("text")
    )
    training_data = (
        join_lookup(
            docs.select("doc_id", "text"), sampled_labels_df, ["doc_id"], "inner"
        )
        .select("doc_id", "label", features_col.alias("values"))
        .distinct()
        .orderBy(F.xxhash64("doc_id", "values"))
        .limit(training_rows)
        .toArrow()
    )
    features = (
        training_data["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, training_data["label"].to_numpy(), params)


def quality_score(model: Forest, text: str = "text") -> Column:
    """Return the predicted probability (0 to 1) that a text is high quality. Null text is scored as empty."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            features = np.array(
                [document_statistics(text.as_py()) for text in texts]
            ).reshape(-1, len(FEATURE_NAMES))
            yield pa.array(model.predict(features))

    return F.arrow_udf(score, "double")(text_of(text))


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged. Duplicates are all kept or all dropped."""
    return docs.filter(quality_score(model) >= threshold)
