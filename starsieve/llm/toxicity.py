"""Grade text toxicity using ordinal regression on words and word stems.

A linear model scores each text, and ordered thresholds on that score give the probability of
exceeding each grade. Features are whole words and their prefixes, so that an unseen inflection
of an abusive word still contributes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.llm import arrays
from starsieve.llm.ordinal import fit_cumulative_link
from starsieve.llm.tasks import map_texts, make_text_udf_column
from starsieve.llm.words import Words
from starsieve.sources.scratch import materialize

# The last length is large enough to cover the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 1 << 31)
# A feature's value is the square root of its count per _NORMALIZATION_WORDS words. Text lengths
# are increased by _SMOOTHING_WORDS so that a single word cannot dominate a very short text.
_NORMALIZATION_WORDS = 300
_SMOOTHING_WORDS = 30
# A feature is considered abusive if at least this fraction of the examples containing it are toxic.
_ABUSIVE_SHARE = 0.9


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, ``thresholds`` between them, and a weight per sorted feature hash."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the weighted sum of each text's features."""
        rows, columns, values = _build_feature_matrix(texts, self.features)
        sums = np.bincount(rows, values * self.weights[columns], len(texts))
        return pa.array(sums, pa.float64())


def train_severity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1_000,
    penalty: float = 0.5,
    toxic_grades: int = 3,
) -> SeverityModel:
    """Train a severity model on documents joined to ``labels`` (``doc_id``, integer ``grade``).

    Grade 0 is non-toxic, and higher grades are more severe. At most ``max_examples`` labels are
    sampled by ID hash. Spark selects the ``max_features`` features most strongly associated with
    a grade above 0, and only their values are collected to the driver for fitting.

    With binary (0/1) labels, toxic examples are binned into ``toxic_grades`` quantiles by their
    density of features that rarely occur in non-toxic examples.

    Label rows with a null are ignored, and duplicate IDs keep their highest grade. With fewer than
    two distinct grades, the model always predicts the observed grade, or 0 if there is none.
    """
    valid_labels = labels.select("doc_id", "grade").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(
        labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts) or [0])
    if len(grades) == 1:
        return SeverityModel(grades, np.empty(0), np.empty(0, np.uint64), np.empty(0))

    toxic_rate = 1 - grade_counts.get(0, 0) / sum(grade_counts.values())
    features = _select_top_features(examples, toxic_rate, max_features)

    def extract_features(batch_grades: pa.Array, texts: pa.Array) -> tuple:
        rows, *entries = _build_feature_matrix(texts, features)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return batch_grades, *(
            pa.ListArray.from_arrays(offsets, column) for column in entries
        )

    schema = "grade bigint, features array<bigint>, values array<double>"
    matrix = map_texts(examples, "grade", extract_features, schema).toArrow()
    targets, columns, values = (column.combine_chunks() for column in matrix.columns)
    entries = columns.value_parent_indices(), columns.flatten(), values.flatten()
    targets, *entries = (column.to_numpy() for column in (targets, *entries))
    if grades.tolist() == [0, 1]:
        targets = _grade_by_intensity(targets, *entries, toxic_grades)
    grades, levels = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_cumulative_link(*entries, levels, len(features), penalty)
    return SeverityModel(grades, thresholds, features, weights)


def grade_severity(
    documents: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Add each text's expected ``severity``, median ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if P(grade > 0) is at least ``toxic_threshold``. A null or empty text has no
    features and is graded by the model thresholds alone. Rows are graded independently on their
    full text, without a shuffle. Existing columns with these four names are replaced.
    """
    scored = documents.withColumn(
        "severity", make_text_udf_column(documents, model.scores, "double")
    )
    min_grade, *higher_grades = model.grades.tolist()
    severity = F.lit(float(min_grade))
    grade = F.lit(min_grade)
    probability = F.lit(float(min_grade > 0))
    for lower, upper, threshold in zip(
        [min_grade, *higher_grades], higher_grades, model.thresholds.tolist()
    ):
        exceedance_prob = 1 / (1 + F.exp(threshold - F.col("severity")))
        severity += (upper - lower) * exceedance_prob
        grade = F.when(exceedance_prob >= 0.5, upper).otherwise(grade)
        if lower <= 0 < upper:
            probability = exceedance_prob
    return scored.withColumns(
        {
            "severity": severity,
            "grade": grade,
            "toxic_probability": probability,
            "toxic": probability >= toxic_threshold,
        }
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Drop rows that ``grade_severity`` flags as toxic, leaving all columns unchanged."""
    graded = grade_severity(
        documents.select(F.struct("*").alias("row"), "text"), model, toxic_threshold
    )
    return graded.where(~F.col("toxic")).select("row.*")


def _grade_by_intensity(
    labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_grades: int,
) -> np.ndarray:
    """Bin positive labels into grades 1 to ``n_grades`` by the sum of abusive feature values."""
    is_abusive = np.bincount(columns, labels[rows]) >= _ABUSIVE_SHARE * np.bincount(
        columns
    )
    intensity = np.bincount(rows, values * is_abusive[columns], len(labels))
    bin_edges = np.quantile(intensity[labels == 1], np.arange(1, n_grades) / n_grades)
    return labels * (1 + np.searchsorted(bin_edges, intensity))


def _hash_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return stem hashes by (length, word), a mask of distinct stems per word, and text offsets."""
    words = Words(texts)
    hashes = words.stem_hashes(STEM_LENGTHS)
    is_distinct = np.ones(hashes.shape, bool)
    is_distinct[1:] = hashes[1:] != hashes[:-1]
    return hashes, is_distinct, words.offsets


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> tuple:
    """Build the sparse document-feature matrix in COO format: (rows, columns, values)."""
    hashes, is_distinct, offsets = _hash_stems(texts)
    positions, columns = arrays.find_hashes(hashes.ravel(), features)
    rows = arrays.find_item_indices(positions % max(hashes.shape[1], 1), offsets)
    cell_keys, counts = np.unique(
        (rows << 32 | columns)[is_distinct.ravel()[positions]], return_counts=True
    )
    rows = cell_keys >> 32
    frequencies = (
        counts * _NORMALIZATION_WORDS / (np.diff(offsets)[rows] + _SMOOTHING_WORDS)
    )
    return rows, cell_keys & 0xFFFFFFFF, np.sqrt(frequencies)


def _select_top_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Select the features whose toxic rate exceeds the base rate by the most standard errors."""

    def count_doc_frequencies(grades: pa.Array, texts: pa.Array) -> tuple:
        hashes, is_distinct, offsets = _hash_stems(texts)
        rows = np.broadcast_to(
            np.repeat(np.arange(len(texts)), np.diff(offsets)), hashes.shape
        )
        encoded = pa.array(hashes[is_distinct].view(np.int64)).dictionary_encode()
        cell_keys = np.sort(rows[is_distinct] << 32 | encoded.indices.to_numpy())
        cell_keys = cell_keys[arrays.run_offsets(cell_keys)[:-1]]
        columns = cell_keys & 0xFFFFFFFF
        is_toxic = grades.to_numpy()[cell_keys >> 32] > 0
        toxic_counts = np.bincount(columns[is_toxic], minlength=len(encoded.dictionary))
        return encoded.dictionary, np.bincount(columns), toxic_counts

    batch_counts = map_texts(
        examples,
        "grade",
        count_doc_frequencies,
        "feature bigint, texts bigint, toxic bigint",
    )
    excess = (F.sum("toxic") - toxic_rate * F.sum("texts")) / F.sqrt(F.sum("texts"))
    scored = batch_counts.groupBy("feature").agg(
        excess.alias("excess"), F.sum("toxic").alias("toxic")
    )
    ranked = scored.where("toxic > 1").orderBy(
        F.desc("excess"), F.desc("toxic"), "feature"
    )
    return np.sort(
        np.array([row.feature for row in ranked.take(max_features)], np.int64).view(
            np.uint64
        )
    )
