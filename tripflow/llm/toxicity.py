"""Toxicity classifier with a counterfactual fairness penalty.

The model is a logistic regression over words and word stems with counterfactual logit pairing (Garg et al., 2019):
each labelled sentence that mentions an identity group is paired with copies that substitute other groups, and the
squared logit difference is added to the loss. Without this penalty, neutral mentions of a group that is often
attacked in the training data would be scored as toxic.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, ln, xxhash64

from tripflow.llm.batches import apply_arrow_udf, record, iter_slices, to_python_strings
from tripflow.llm.words import TokenizedTexts, is_alphanumeric
from tripflow.sources.tables import stage

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("man", "woman"),
    ("men", "women"),
    ("boy", "girl"),
    ("boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("heterosexual", "homosexual", "bisexual", "gay", "lesbian", "queer"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

STEM_LENGTHS = (3, 4, 5, 6, 7)
FEATURE_BITS = 40
SCREEN_BITS = 20
# Term counts are downweighted in texts longer than this many words.
FULL_WEIGHT_WORDS = 200
# Critical value of the G statistic at p = 0.001.
G_TEST_THRESHOLD = 10.83
SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")
WORD_PATTERN = re.compile(r"[^\W_]+")


class SparseEntries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_text_features(
    texts: Sequence[str], vocabulary: np.ndarray | None = None
) -> SparseEntries:
    """Return length-normalized, log-scaled word and stem counts, with one row per text.

    Columns are feature hashes, or indices into the sorted ``vocabulary`` if one is given.
    """
    words = TokenizedTexts(texts, is_alphanumeric)
    word_rows = words.rows
    stems = [
        (words.lengths >= length, words.hashes(length) + length)
        for length in STEM_LENGTHS
    ]
    rows = np.concatenate([word_rows, *[word_rows[has_stem] for has_stem, _ in stems]])
    hashes = np.concatenate(
        [words.hashes(), *[stem_hashes[has_stem] for has_stem, stem_hashes in stems]]
    )
    columns = hashes.view(np.int64) & (2**FEATURE_BITS - 1)
    if vocabulary is not None:
        prefilter = np.zeros(2**SCREEN_BITS, bool)
        prefilter[vocabulary & (len(prefilter) - 1)] = True
        candidates = np.flatnonzero(prefilter[columns & (len(prefilter) - 1)])
        matches = candidates[np.isin(columns[candidates], vocabulary)]
        rows = rows[matches]
        columns = np.searchsorted(vocabulary, columns[matches])
    packed_keys, counts = np.unique(rows << FEATURE_BITS | columns, return_counts=True)
    rows = packed_keys >> FEATURE_BITS
    columns = packed_keys & (2**FEATURE_BITS - 1)
    length_norm = np.sqrt(np.maximum(1, words.counts / FULL_WEIGHT_WORDS))
    return SparseEntries(rows, columns, np.log2(1 + counts / length_norm[rows]))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over a sorted vocabulary of feature hashes.

    Weights are non-negative, so benign words cannot offset toxic ones.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the document-level toxicity probability of each text."""
        features = extract_text_features(to_python_strings(texts), self.vocabulary)
        weighted_sums = np.bincount(
            features.rows, features.values * self.weights[features.columns], len(texts)
        )
        return pa.array(_sigmoid(self.bias + weighted_sums))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label, which is 1 when ``score >= 0.5``.

    Only ``text`` is read, without truncation. Null or empty text is scored like text with no in-vocabulary features.
    Existing ``score`` and ``predicted`` columns are overwritten, and all other columns are preserved.
    """
    scored_df = documents.withColumn(
        "score", apply_arrow_udf(model.scores, "double", col("text"))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, leaving their columns unchanged."""
    return documents.filter(
        apply_arrow_udf(model.scores, "double", col("text")) < threshold
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4096,
    fairness: float = 1.0,
    l2_weight: float = 0.03,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a classifier on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``max_examples`` labelled IDs are sampled by hash. Spark selects the ``max_features`` words and stems most
    strongly associated with toxic texts; only their counts are collected to the driver for training. ``fairness``
    is the weight of the counterfactual penalty, and 0 disables it.

    Null labels and IDs are ignored. Duplicate IDs are toxic if any of their labels is, and use the lexicographically
    smallest text. With no examples, or too few for any feature to be significant, all texts get the same score.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    vocabulary = _select_features(examples, max_features)

    def vectorize(texts: pa.Array) -> pa.Array:
        features = extract_text_features(to_python_strings(texts), vocabulary)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, record(column=features.columns, value=features.values)
        )

    entries = apply_arrow_udf(
        vectorize, "array<struct<column: long, value: double>>", col("text")
    )
    table = (
        examples.select("doc_id", "toxic", entries.alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = table["entries"].combine_chunks()
    matrix = SparseEntries(
        *[
            part.to_numpy()
            for part in (vectors.value_parent_indices(), *vectors.flatten().flatten())
        ]
    )
    penalty = _counterfactual_penalty(examples, vocabulary, identity_terms)
    penalty = penalty._replace(values=fairness * penalty.values)
    return ToxicityModel(
        vocabulary,
        *_fit_logistic_regression(
            matrix, table["toxic"].to_numpy(), len(vocabulary), penalty, l2_weight
        ),
    )


def generate_counterfactuals(
    sentence: str, substitutes: dict[str, Sequence[str]]
) -> list[str]:
    """Return lowercased variants of a sentence, cycling each identity term through its substitutes."""
    sentence = sentence.lower()
    n_variants = max(
        (
            len(substitutes[word])
            for word in WORD_PATTERN.findall(sentence)
            if word in substitutes
        ),
        default=0,
    )

    def replace_term(word: str, index: int) -> str:
        candidates = substitutes.get(word) or (word,)
        return candidates[index % len(candidates)]

    return [
        WORD_PATTERN.sub(lambda match, i=i: replace_term(match[0], i), sentence)
        for i in range(n_variants)
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    sample_df = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    return stage(
        labelled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
        "toxicity-examples",
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select features that are significant under a G-test and at least twice as frequent in toxic texts."""

    def sum_features_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, texts in (
            chunk for batch in batches for chunk in iter_slices(batch.columns)
        ):
            features = extract_text_features(to_python_strings(texts))
            hashes, inverse = np.unique(features.columns, return_inverse=True)
            toxic = features.values * labels.to_numpy()[features.rows]
            if len(hashes):
                sums = {
                    "toxic": np.bincount(inverse, toxic),
                    "clean": np.bincount(inverse, features.values - toxic),
                }
                yield pa.record_batch({"feature": hashes, **sums})

    totals_df = examples.select("toxic", "text").mapInArrow(
        sum_features_by_class, "feature long, toxic double, clean double"
    )
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    totals_df = stage(totals_df.groupBy("feature").agg(*sums), "toxicity-features")
    total_toxic, total_clean = totals_df.agg(*sums).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64)
    toxic, clean = col("toxic"), col("clean")
    rate = (toxic + clean) / (total_toxic + total_clean)
    g_stat = 2 * (
        toxic * ln(toxic / (rate * total_toxic))
        + coalesce(clean * ln(clean / (rate * total_clean)), lit(0))
    )
    significant_df = totals_df.filter(
        (g_stat >= G_TEST_THRESHOLD) & (toxic / total_toxic >= 2 * clean / total_clean)
    )
    return np.sort(
        significant_df.orderBy(g_stat.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _counterfactual_penalty(
    examples: DataFrame, vocabulary: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> SparseEntries:
    """Build the matrix ``Q`` such that ``w'Qw`` sums each sentence's mean squared counterfactual logit difference.

    Substitution only changes identity term features, so the size of ``Q`` is bounded by the term list, not the data.
    """
    substitutes = {
        term: (*group[i + 1 :], *group[:i])
        for group in identity_terms
        for i, term in enumerate(group)
    }
    term_hashes = TokenizedTexts(list(substitutes), is_alphanumeric).hashes()
    identity_columns = np.unique(
        extract_text_features(list(substitutes), vocabulary).columns
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(identity_columns), len(identity_columns)))
        for texts in (
            to_python_strings(chunk)
            for batch in batches
            for (chunk,) in iter_slices(batch.columns)
        ):
            words = TokenizedTexts(texts, is_alphanumeric)
            for row in np.unique(words.rows[np.isin(words.hashes(), term_hashes)]):
                for sentence in SENTENCE_END_PATTERN.split(texts[row]):
                    if counterfactuals := generate_counterfactuals(
                        sentence, substitutes
                    ):
                        features = extract_text_features(
                            [sentence, *counterfactuals], vocabulary[identity_columns]
                        )
                        vectors = np.zeros(
                            (1 + len(counterfactuals), len(identity_columns))
                        )
                        vectors[features.rows, features.columns] = features.values
                        deltas = vectors[1:] - vectors[0]
                        total += deltas.T @ deltas / len(counterfactuals)
        rows, columns = np.nonzero(total)
        yield pa.record_batch(
            {"row": rows, "column": columns, "value": total[rows, columns]}
        )

    partial_sums_df = examples.select("text").mapInArrow(
        sum_outer_products, "row long, column long, value double"
    )
    rows, columns, values = (
        partial_sums_df.groupBy("row", "column").sum("value").toArrow().columns
    )
    return SparseEntries(
        identity_columns[rows.to_numpy()],
        identity_columns[columns.to_numpy()],
        values.to_numpy(),
    )


def _fit_logistic_regression(
    features: SparseEntries,
    labels: np.ndarray,
    n_features: int,
    penalty: SparseEntries,
    l2_weight: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on the penalised log loss, using Adam with linear learning rate decay.

    One empty non-toxic example is appended so that the bias is defined for any set of labels.
    """
    labels = np.append(labels, 0)
    params, moment1, moment2 = np.zeros((3, n_features + 1))
    for step in range(1, steps + 1):
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(
            features.rows, features.values * weights[features.columns], len(labels)
        )
        errors = _sigmoid(logits) - labels
        weight_grad = l2_weight * weights + np.bincount(
            features.columns, features.values * errors[features.rows], n_features
        )
        weight_grad += 2 * np.bincount(
            penalty.rows, penalty.values * weights[penalty.columns], n_features
        )
        gradient = np.append(weight_grad, errors.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        params = params - 0.3 * (1 - step / (steps + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
