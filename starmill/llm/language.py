"""Language identification using a byte-level CNN trained on the corpus's own labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    least,
    length,
    lit,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from starmill.llm.byte_cnn import (
    ByteConvNet,
    split_into_windows,
    softmax,
    train_network,
)
from starmill.llm.tasks import (
    Columns,
    select_id_and_text,
    drop_null_ids,
    find_run_starts,
    apply_text_udf,
)

UNDETERMINED = "und"
MAX_EXAMPLES = 16_000
EXCERPT_CHARS = 360
# Noise and unknown scripts score far below this threshold. A single word or a mix of known languages still meets it.
MIN_SCORE = 0.15


@dataclass
class LanguageModel:
    """A network and its language labels, excluding the noise class. Both are absent if there was no training data."""

    languages: list[str]
    network: ByteConvNet | None

    def predict(self, texts: pa.Array) -> Columns:
        """Predict ``lang_pred`` and ``score`` from the length-weighted mean window logits of each lowercased text."""
        if not self.network:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_indices, weights = split_into_windows(pc.utf8_lower(texts))
        probs = softmax(
            np.add.reduceat(
                self.network.logits(windows) * weights[:, None],
                find_run_starts(text_indices),
            )
        )[:, :-1]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(predictions),
            "score": probs.max(axis=1) * has_letter,
        }


def _sample_training_excerpts(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    """Return a deduplicated, hash-based sample of text excerpts, roughly balanced across languages."""
    valid_docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    counts = valid_docs.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise ValueError(f"{max_examples} examples cannot cover all languages")
    fractions = [
        lit(value)
        for lang, size in counts
        for value in (lang, max_examples / len(counts) / size)
    ]
    # Hash the text rather than the id so that the model is independent of ids and partitioning.
    sample_key = pmod(xxhash64("text"), lit(2**32)) / 2**32
    fraction = try_element_at(
        create_map(*fractions).cast("map<string, double>"), "lang"
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - EXCERPT_CHARS + 1, lit(1))) + 1
    )
    sampled = valid_docs.filter(
        (sample_key < fraction) & col("text").rlike(r"\p{L}")
    ).select(
        (sample_key / least(fraction, lit(1.0))).alias("turn"),
        "lang",
        substring("text", start, EXCERPT_CHARS).alias("text"),
    )
    return (
        sampled.distinct().orderBy("turn", "lang", "text").limit(max_examples).toArrow()
    )


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_filters: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    At most ``max_examples`` excerpts of ``EXCERPT_CHARS`` characters are collected to the driver. The defaults suit
    a few languages; increase ``num_filters`` (per kernel width) and ``steps`` to support dozens.
    """
    examples = _sample_training_excerpts(labelled_docs, max_examples)
    if not examples.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    windows, text_indices, _ = split_into_windows(
        pc.utf8_lower(examples["text"].combine_chunks())
    )
    return LanguageModel(
        languages.tolist(),
        train_network(
            windows, labels[text_indices], len(languages), num_filters, steps
        ),
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text without a shuffle, returning ``doc_id``, ``lang_pred`` and its probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had no training
    data. Ties go to the language that sorts first. Duplicate rows are kept; rows with a null id are dropped.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _predict_language(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the full rows classified as one of ``languages`` (default: any trained) with at least ``min_score``."""
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    prediction = _predict_language(docs, model)
    return drop_null_ids(docs).filter(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )
