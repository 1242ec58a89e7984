"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed character
n-grams. The SVM for two related languages is trained only on examples of those two, so all of its
weights go towards the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wagemill.llm.arrays import list_array_to_matrix, matrix_to_list_array
from wagemill.llm.passes import passes_over
from wagemill.llm.selection import TEXT_VERSION, KeyFilter
from wagemill.llm.tasks import map_each_group, map_texts, create_small_dataframe
from wagemill.llm.text import category_table, extract_code_points
from wagemill.relational.keyed import summarize
from wagemill.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13

# Caps the size of the model, which is shipped to every task. Each binary classifier takes 32 KB.
MAX_CLASSIFIERS = 4000

# The SVM's C parameter: the weight of the training loss relative to the margin.
SVM_COST = 1.0
GRADIENT_STEPS = 200

# Log-odds per unit of margin, used to convert margins to confidence scores.
MARGIN_SLOPE = 4.0

_FAMILY_LEVEL_KEY = ""
_LANGUAGE_COUNTS_SCHEMA = "lang string, texts long"
_NUM_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class OneVsOneClassifier(NamedTuple):
    """Class labels and one weight vector per class pair. A positive margin favours the first."""

    choices: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class index with the most pairwise wins, and its lowest confidence."""
        margins = np.full(
            (len(features), len(self.choices), len(self.choices)), np.inf, np.float32
        )
        first, second = np.triu_indices(len(self.choices), 1)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(MARGIN_SLOPE / 2 * margins.min(axis=2))) / 2
        predictions = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, in the same order."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = _extract_ngram_features(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            families, family_confidence = self.families.decide(features)
            families[~features.any(axis=1)] = -1
            for family in np.unique(families[families >= 0]):
                rows = np.flatnonzero(families == family)
                classifier = self.languages[family]
                predictions, lang_confidence = classifier.decide(features[rows])
                labels[rows] = np.array(classifier.choices, object)[predictions]
                scores[rows] = family_confidence[rows] * lang_confidence
        return labels, scores


def train_language_model(
    labelled_docs: DataFrame,
    examples: int = 400,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Each SVM is fitted in its own task, on at most ``examples`` distinct texts per class. Texts are
    sampled by hash, with the quota split equally among the languages of a family. If there are no
    valid rows, the returned model has no languages.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    with passes_over(labelled_docs):
        sample = materialize(_sample_training_examples(valid_docs, examples))
        lang_rows = sample.select("lang").distinct().limit(MAX_CLASSIFIERS).collect()
        langs_by_family = _group_by_family(
            sorted(row.lang for row in lang_rows), families
        )
        class_maps = {_FAMILY_LEVEL_KEY: langs_by_family} | {
            family: {lang: [lang] for lang in langs}
            for family, langs in langs_by_family.items()
        }
        class_pairs = [
            pair
            for classes in class_maps.values()
            for pair in combinations(classes.values(), 2)
        ]
        if len(class_pairs) >= MAX_CLASSIFIERS:
            raise ValueError(
                "too many languages for their families; name more families"
            )
        assignments = [
            (svm_id, lang, sign, max(1, examples // len(langs)))
            for svm_id, pair in enumerate(class_pairs)
            for sign, langs in zip((1.0, -1.0), pair)
            for lang in langs
        ]
        assignments_df = create_small_dataframe(
            spark, assignments, "group long, lang string, sign float, wanted int"
        )
        training_data = sample.join(assignments_df, "lang").filter("place <= wanted")
        fitted_svms = map_each_group(
            training_data, "lot", _fit_svm, "machine long, weights array<float>"
        )
        weights_table = fitted_svms.toArrow().sort_by("machine")

    weights = (
        weights_table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    end_offsets = np.cumsum(
        [len(classes) * (len(classes) - 1) // 2 for classes in class_maps.values()]
    )
    family_classifier, *lang_classifiers = map(
        OneVsOneClassifier,
        map(list, class_maps.values()),
        np.split(weights, end_offsets),
    )
    return LanguageModel(family_classifier, lang_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``version``, ``lang_pred`` and a ``score`` from 0 to 1 for every row.

    Predictions use only the text, without truncation. A text that is null or has no letters is
    labelled ``und`` with a score of 0, as is every text if the model has no languages. Ties are
    broken alphabetically. Rows are classified independently, even if they share an id; ``version``
    is the ``xxhash64`` of the text.
    """

    def predict_batch(rows: pa.RecordBatch) -> list:
        return [rows["doc_id"], rows["version"], *model.predict(rows["text"])]

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_VERSION} AS version", "text"
    )
    return map_texts(
        texts,
        predict_batch,
        "doc_id long, version long, lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language score is at least ``min_score``.

    For reference, 50% confidence at both stages gives a score of 0.25. If the model has no
    languages, only texts without letters are dropped.
    """
    docs_with_letters = docs.filter(r"text RLIKE r'\p{L}'")
    if not model.languages:
        return docs_with_letters
    low_confidence = identify_languages(docs_with_letters, model).filter(
        f"score < {min_score}"
    )
    rejected_keys = materialize(low_confidence.select("doc_id", "version").distinct())
    return KeyFilter(rejected_keys, "doc_id", TEXT_VERSION).outside(docs_with_letters)


def _sample_training_examples(docs: DataFrame, examples: int) -> DataFrame:
    """Sample distinct texts per language and return their ``features`` and rank (``place``)."""
    text_hashes = materialize(
        docs.selectExpr("lang", "xxhash64(lang, text) AS lot").distinct()
    )
    lang_counts = summarize(text_hashes, ["lang"], "count(*)").take(MAX_CLASSIFIERS)
    with_counts = text_hashes.join(
        create_small_dataframe(
            docs.sparkSession, lang_counts, _LANGUAGE_COUNTS_SCHEMA
        ).hint("broadcast"),
        "lang",
    )
    # Downsample large languages by hash first to avoid skewed window partitions.
    candidates = with_counts.filter(
        f"pmod(lot, texts) < {examples + 5 * isqrt(examples) + 10}"
    )
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY lot) AS place"
    sampled_hashes = materialize(
        candidates.selectExpr("lang", "lot", rank_expr).filter(f"place <= {examples}")
    )
    texts = KeyFilter(sampled_hashes.select("lot"), "xxhash64(lang, text)").inside(docs)
    distinct_texts = texts.selectExpr(
        "xxhash64(lang, text) AS lot", "text"
    ).dropDuplicates(["lot"])
    return sampled_hashes.join(
        map_texts(distinct_texts, _featurize_batch, "lot long, features array<float>"),
        "lot",
    )


def _group_by_family(
    langs: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in langs:
        langs_by_family.setdefault(
            family_by_code.get(lang.partition("-")[0], f"only {lang}"), []
        ).append(lang)
    return langs_by_family


def _featurize_batch(rows: pa.RecordBatch) -> list:
    return [rows["lot"], matrix_to_list_array(_extract_ngram_features(rows["text"]))]


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted n-gram frequencies (unit L2 norm), or zeros for texts without letters."""
    code_points, text_indices = extract_code_points(pc.utf8_lower(texts))
    is_letter = category_table("L").take(code_points) == 0
    letter_codes = code_points * is_letter + 1
    offsets = text_indices << FEATURE_BITS
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    # A valid n-gram contains a letter and has non-letters only at its ends, so it never spans words.
    hashes = letter_codes * _HASH_MULTIPLIER
    is_valid_ngram = is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        flat_indices = offsets[: len(hashes)] + (hashes >> 32 - FEATURE_BITS)
        np.add.at(counts, flat_indices, is_valid_ngram.astype(np.float32))
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ letter_codes[length:]
        ) * _HASH_MULTIPLIER
        if length == 1:
            is_valid_ngram = is_letter[:-1] | is_letter[1:]
        else:
            is_valid_ngram = is_valid_ngram[:-1] & is_letter[length - 1 : -1]
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_svm(rows: pa.RecordBatch) -> list:
    """Fit a linear SVM with squared hinge loss, by accelerated projected gradient on the dual.

    There is no intercept, so a text unlike any training example has a margin near 0. Class weights
    are balanced, so both classes contribute equally regardless of their size.
    """
    signs = rows["sign"].to_numpy()
    signed_features = list_array_to_matrix(rows["features"]) * signs[:, None]
    class_fractions = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    hessian = signed_features @ signed_features.T + np.diag(class_fractions / SVM_COST)
    step_size = 1 / np.abs(hessian).sum(axis=1).max()
    alphas = lookahead = np.zeros(len(signs))
    for iteration in range(GRADIENT_STEPS):
        next_alphas = np.maximum(lookahead - step_size * (hessian @ lookahead - 1), 0)
        alphas, lookahead = next_alphas, next_alphas + iteration / (iteration + 3) * (
            next_alphas - alphas
        )
    return [
        rows["group"][:1],
        matrix_to_list_array((alphas.astype(np.float32) @ signed_features)[None]),
    ]
