"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

Two logistic regressions use different feature views of a document. The *content* view covers the text itself:
character classes, word lengths and repetition. The *metadata* view covers only page-level properties: metadata
columns, such as source and language, plus size, line statistics and compression ratio. Both are first fitted on
the labelled documents. In each round, each view then scores the unlabelled documents, and its confident predictions
become pseudo-labels for the other view, unless that view is more confident of the opposite label. This keeps a weak
view from degrading a strong one. Each view is calibrated on held-out labels, and a final regression combines the two.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, permutations
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marksheet.llm.arrays import (
    as_list_array,
    as_matrix,
    split_at_offsets,
    compress_bytes,
    release_memory,
)
from marksheet.llm.rows import (
    bounded_sample,
    hash_to_unit_interval,
    nest_input_columns,
    unnest_input_columns,
    to_utf8_bytes,
)
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint

VIEWS = ("content", "metadata")

# Byte classes. Any unlisted byte, such as a lower-case or non-ASCII letter, falls into class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:?'\"()-",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    sum(
        class_id * (byte in members)
        for class_id, members in enumerate(_BYTE_CLASSES, 1)
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
_CATEGORY_SLOTS = 32

# Divisor that scales log sizes to the range of the other features, roughly 0 to 1.
_LOG_SCALE = 10
_MIN_STDDEV = 0.05
_PSEUDO_LABEL_WEIGHT = 0.2
_CALIBRATION_PENALTY = 0.1
_NUM_FOLDS = 4
_NEWTON_STEPS = 30
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Linear:
    """A linear model of the log-odds that a document is good."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.bias

    def then(self, calibration: "Linear") -> "Linear":
        """Compose this model with a single-input calibration model applied to its output."""
        (slope,) = calibration.weights
        return Linear(self.weights * slope, float(self.bias * slope + calibration.bias))


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each of the ``VIEWS``, and the model that combines them.

    ``pseudo_labels`` records the number of confident predictions per view in each co-training round.
    ``classifiers`` is empty if there were no training labels.
    """

    metadata_columns: Sequence[str]
    classifiers: Sequence[Linear] = ()
    combination: Linear | None = None
    pseudo_labels: Sequence[dict[str, int]] = ()

    def probabilities(self, views: Sequence[np.ndarray]) -> np.ndarray:
        """Return one probability column per view, followed by the combined probability."""
        if not self.classifiers:
            return np.ones((len(views[0]), len(VIEWS) + 1))
        logits = np.column_stack(
            [
                classifier(view)
                for classifier, view in zip(self.classifiers, views, strict=True)
            ]
        )
        return _sigmoid(np.column_stack([logits, self.combination(logits)]))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata_columns: Sequence[str] = ("source", "lang", "n_chars"),
    exchanges: int = 3,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
    max_pseudo_labelled: int = 12_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Co-train a model on all ``documents``. ``labels`` holds an id and a label, 1 for good and 0 for bad.

    Training runs for ``exchanges`` rounds. In each, an unlabelled document is a pseudo-label candidate if a view
    gives either class a probability of at least ``confidence``. Each fit uses at most ``max_labelled`` labelled
    and ``max_pseudo_labelled`` pseudo-labelled rows, sampled by hash, which bounds the data collected to the driver.

    Labels that are null, neither 0 nor 1, or match no document are ignored. Multiple labels for one id are
    resolved by majority vote, and ties are treated as unlabelled. Null and blank texts are excluded. With no
    labels, the model accepts every non-blank document.
    """
    label = F.col(label_column).cast("double")
    votes = (
        labels.where(label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.avg(label).alias("share"))
    )
    majority_labels = votes.where("share != 0.5").select(
        "id", (F.col("share") > 0.5).alias("good")
    )
    features_df = documents.where(_has_words(text_column)).select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text_column, *metadata_columns).alias("lot"),
        _build_view_features(documents, text_column, metadata_columns).alias("views"),
    )
    training_df = checkpoint(
        lookup(features_df, majority_labels, ["id"]).select("lot", "views.*", "good")
    )
    labelled_df = training_df.where("good IS NOT NULL")
    labelled = _Examples.of(
        bounded_sample(
            labelled_df, F.col("lot"), labelled_df.count(), max_labelled
        ).collect(),
        VIEWS,
    )
    if not len(targets := labelled.good):
        return QualityModel(metadata_columns)

    learners = [_ViewLearner(view, labelled) for view in VIEWS]
    calibrations = [learner.calibrate()[0] for learner in learners]
    history = []
    for round_number in range(1, exchanges + 1):
        quota = min(max_pseudo_labelled, 2 * len(targets)) * round_number // exchanges
        class_quotas = {
            True: round(quota * targets.mean()),
            False: round(quota * (1 - targets.mean())),
        }
        confident_counts, pseudo_labelled = _generate_pseudo_labels(
            training_df.where("good IS NULL"),
            _fit_calibrated_classifiers(learners, calibrations),
            confidence,
            class_quotas,
        )
        history.append(confident_counts)
        for learner, examples in zip(learners, pseudo_labelled, strict=True):
            learner.lesson = examples

    calibrations, held_out_logits = zip(
        *(learner.calibrate() for learner in learners), strict=True
    )
    combination = _fit_logistic_regression(
        np.column_stack(held_out_logits), targets, penalty=_CALIBRATION_PENALTY
    )
    return QualityModel(
        metadata_columns,
        _fit_calibrated_classifiers(learners, calibrations),
        combination,
        history,
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the probabilities ``content_score``, ``metadata_score`` and the combined ``quality_score``.

    ``accepted`` is true when ``quality_score`` is at least ``threshold``. These four columns replace input columns
    of the same names. Null or blank text scores 0. Null metadata is treated as its own value. Texts are never
    truncated. Rows are scored independently without a shuffle, so ids are unused and empty input gives empty output.
    """
    content, metadata, combined = (
        F.col("scores")[index] for index in range(len(VIEWS) + 1)
    )
    scored = _with_scores(documents, model, text_column)
    return unnest_input_columns(
        scored,
        content_score=content,
        metadata_score=metadata,
        quality_score=combined,
        accepted=combined >= threshold,
    )


def filter_documents_by_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with the input columns unchanged."""
    return unnest_input_columns(
        _with_scores(documents, model, text_column).where(
            F.col("scores")[len(VIEWS)] >= threshold
        )
    )


def _with_scores(
    documents: DataFrame, model: QualityModel, text_column: str
) -> DataFrame:
    def predict_probabilities(views: pa.Array) -> pa.Array:
        return as_list_array(
            model.probabilities(
                [_unpack_features(views.field(view).to_pylist()) for view in VIEWS]
            )
        )

    # Marked nondeterministic so that a filter on the result does not make Spark extract the features twice.
    score_udf = F.arrow_udf(predict_probabilities, "array<double>").asNondeterministic()
    scores = F.when(
        _has_words(text_column),
        score_udf(_build_view_features(documents, text_column, model.metadata_columns)),
    )
    return nest_input_columns(
        documents, scores.otherwise(F.lit([0.0] * (len(VIEWS) + 1))).alias("scores")
    )


class _Examples(NamedTuple):
    """A bounded sample of documents, with ``features`` by view and boolean labels in ``good``."""

    features: dict[str, np.ndarray]
    good: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row], views: Sequence[str]) -> "_Examples":
        features = {
            view: _unpack_features([row[view] for row in rows]) for view in views
        }
        return cls(features, np.array([row.good for row in rows], bool))


class _ViewLearner:
    """Trains one view on the labelled documents and the other view's pseudo-labels, stored in ``lesson``."""

    def __init__(self, view: str, labelled: _Examples):
        self._view = view
        self._features = labelled.features[view]
        self._good = labelled.good
        self.lesson = _Examples({view: self._features[:0]}, self._good[:0])

    def fit(self, train_mask: np.ndarray | bool = True) -> Linear:
        """Fit on the pseudo-labelled examples and the labelled rows selected by ``train_mask``."""
        pseudo_features = self.lesson.features[self._view].reshape(
            -1, self._features.shape[1]
        )
        sample_weight = np.append(
            np.ones(len(self._good)) * train_mask,
            np.full(len(pseudo_features), _PSEUDO_LABEL_WEIGHT),
        )
        return _fit_logistic_regression(
            np.vstack([self._features, pseudo_features]),
            np.append(self._good, self.lesson.good),
            sample_weight,
        )

    def calibrate(self) -> tuple[Linear, np.ndarray]:
        """Fit Platt scaling on out-of-fold logits. Return the calibration model and the calibrated logits."""
        folds = np.argsort(np.argsort(self._good, kind="stable")) % _NUM_FOLDS
        logits = np.zeros(len(self._good))
        for fold in np.unique(folds):
            logits[folds == fold] = self.fit(folds != fold)(
                self._features[folds == fold]
            )
        calibration = _fit_logistic_regression(
            logits[:, None], self._good, penalty=_CALIBRATION_PENALTY
        )
        return calibration, calibration(logits[:, None])


def _fit_calibrated_classifiers(
    learners: Sequence[_ViewLearner], calibrations: Sequence[Linear]
) -> list[Linear]:
    return [
        learner.fit().then(calibration)
        for learner, calibration in zip(learners, calibrations, strict=True)
    ]


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Sequence[Linear],
    confidence: float,
    class_quotas: dict[bool, int],
) -> tuple[dict[str, int], list[_Examples]]:
    """Return each view's count of confident predictions, and its examples pseudo-labelled by the other view."""
    logit_threshold = log(confidence / (1 - confidence))

    def predict_labels(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = [
            classifier(_unpack_features(packed.to_pylist()))
            for classifier, packed in zip(classifiers, (content, metadata), strict=True)
        ]
        is_confident = [
            view_logits * np.sign(sum(logits)) >= logit_threshold
            for view_logits in logits
        ]
        return pa.StructArray.from_arrays(
            [sum(logits) > 0, *is_confident], ["good", *VIEWS]
        )

    predict_udf = F.arrow_udf(
        predict_labels, "good boolean, content boolean, metadata boolean"
    ).asNondeterministic()
    predictions = unlabelled.withColumn("verdict", predict_udf(*VIEWS)).withColumn(
        "good", F.col("verdict.good")
    )
    totals = (
        predictions.groupBy("good")
        .agg(*(F.count_if(f"verdict.{view}").alias(view) for view in VIEWS))
        .collect()
    )
    counts = Counter({(view, row.good): row[view] for row in totals for view in VIEWS})

    def is_sampled(teacher: str) -> Column:
        positive_rate, negative_rate = (
            class_quotas[label] / max(counts[teacher, label], 1)
            for label in (True, False)
        )
        return F.col(f"verdict.{teacher}") & (
            hash_to_unit_interval(F.col("lot"))
            < F.when(F.col("good"), positive_rate).otherwise(negative_rate)
        )

    # Keep a view's features only where the other view supplies the label. The limit only trims excess sampled rows.
    student_features = {
        student: F.when(is_sampled(teacher), F.col(student))
        for student, teacher in permutations(VIEWS)
    }
    sampled = (
        predictions.withColumns(student_features)
        .dropna(how="all", subset=VIEWS)
        .select("lot", "good", *VIEWS)
    )
    sample_size = sum(class_quotas.values())
    rows = sampled.orderBy("lot").limit(len(VIEWS) * sample_size).collect()
    pseudo_labelled = [
        _Examples.of([row for row in rows if row[view]][:sample_size], [view])
        for view in VIEWS
    ]
    return {
        view: counts[view, True] + counts[view, False] for view in VIEWS
    }, pseudo_labelled


def _has_words(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).rlike(r"\S"), F.lit(False))


def _build_view_features(
    documents: DataFrame, text_column: str, metadata_columns: Sequence[str]
) -> Column:
    """Build a struct of packed features for both views. Numeric columns are log-scaled, others feature-hashed."""
    numeric_features, category_slots = [], []
    for name, field in zip(
        metadata_columns, documents.select(*metadata_columns).schema, strict=True
    ):
        if isinstance(field.dataType, NumericType):
            scaled = F.log1p(F.abs(F.col(name).cast("double"))) / _LOG_SCALE
            numeric_features.append(
                F.when(scaled < float("inf"), scaled).otherwise(0.0)
            )
        else:
            category_slots.append(
                F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORY_SLOTS))
            )

    def extract_features(
        texts: pa.Array, numeric_values: pa.Array, categories: pa.Array
    ) -> pa.Array:
        release_memory()
        features = (
            (_extract_content_features(data), _extract_page_features(data))
            for data in map(pa.BinaryScalar.as_py, texts)
        )
        content, page = map(np.array, zip(*features, strict=True))
        multi_hot = np.zeros((len(texts), _CATEGORY_SLOTS))
        np.put_along_axis(multi_hot, as_matrix(categories, np.int64), 1, axis=1)
        metadata = np.hstack([page, as_matrix(numeric_values, np.float64), multi_hot])
        return pa.StructArray.from_arrays(
            [_pack_features(content), _pack_features(metadata)], VIEWS
        )

    return F.arrow_udf(extract_features, "content binary, metadata binary")(
        to_utf8_bytes(text_column),
        F.array(*numeric_features).cast("array<double>"),
        F.array(*category_slots).cast("array<long>"),
    )


def _pack_features(features: np.ndarray) -> pa.Array:
    """Serialise each row as float32 bytes, which Spark passes through as opaque binary."""
    values = features.astype(np.float32)
    return split_at_offsets(values, np.arange(len(values) + 1) * values[0].nbytes).cast(
        pa.binary()
    )


def _unpack_features(rows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(
        len(rows), -1 if rows else 0
    )


def _extract_content_features(text: bytes) -> np.ndarray:
    """Return square-rooted relative frequencies of byte-class bigrams, word lengths, and repeated words and bigrams."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    bigram_counts = np.bincount(
        byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:],
        minlength=_NUM_BYTE_CLASSES**2,
    )
    words = text.split()
    counts = Counter(words)
    lengths = np.minimum(np.fromiter(map(len, counts), np.int64), _MAX_WORD_LENGTH)
    length_counts = np.bincount(
        lengths, np.fromiter(counts.values(), np.float64), _MAX_WORD_LENGTH + 1
    )[1:]
    repeat_counts = [
        max(counts.values(), default=1) - 1,
        len(words) - len(counts),
        max(len(words) - 1, 0) - len(set(pairwise(words))),
    ]
    return np.sqrt(
        np.append(
            bigram_counts / max(len(text), 1),
            np.append(length_counts, repeat_counts) / max(len(words), 1),
        )
    )


def _extract_page_features(text: bytes) -> list[float]:
    """Return the log-scaled size, line count, and maximum and mean line length, plus the compression ratio."""
    line_lengths = list(map(len, text.split(b"\n")))
    sizes = [
        len(text),
        len(line_lengths),
        max(line_lengths),
        len(text) / len(line_lengths),
    ]
    return [log1p(size) / _LOG_SCALE for size in sizes] + [
        min(len(compress_bytes(text)) / max(len(text), 1), 1)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    penalty: float = 1.0,
) -> Linear:
    """Fit an L2-regularised logistic regression on standardised features using damped Newton steps.

    Rows are standardised in batches to avoid holding a second copy of the feature matrix.
    """
    sample_weight = np.broadcast_to(sample_weight, len(targets))
    batches = [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(targets), _ROWS_PER_BATCH)
    ]
    mean = features.mean(axis=0, dtype=np.float64)
    variance = sum(
        ((features[batch] - mean) ** 2).sum(axis=0) for batch in batches
    ) / len(targets)
    scale = np.maximum(np.sqrt(variance), _MIN_STDDEV)

    def compute_loss_and_derivatives(
        weights: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        loss = penalty * weights @ weights / 2
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for batch in batches:
            design = np.column_stack(
                [(features[batch] - mean) / scale, np.ones(len(targets[batch]))]
            )
            logits = design @ weights
            probabilities = _sigmoid(logits)
            loss += sample_weight[batch] @ (
                np.logaddexp(0, logits) - targets[batch] * logits
            )
            gradient += design.T @ (
                sample_weight[batch] * (probabilities - targets[batch])
            )
            design *= np.sqrt(
                sample_weight[batch] * probabilities * (1 - probabilities)
            )[:, None]
            hessian += design.T @ design
        return loss, gradient, hessian

    weights, step, best_loss = np.zeros(len(mean) + 1), 0.0, np.inf
    for _ in range(_NEWTON_STEPS):
        loss, gradient, hessian = compute_loss_and_derivatives(weights - step)
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss, step = (
            weights - step,
            loss,
            np.linalg.solve(hessian, gradient),
        )
        if step @ gradient < 1e-3:
            break
    return Linear(
        weights[:-1] / scale, float(weights[-1] - weights[:-1] / scale @ mean)
    )
