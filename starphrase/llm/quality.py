"""Document scoring by co-training a text-content and a page-metadata classifier (Blum and Mitchell, 1998).

Both classifiers are trained on a bounded sample of labelled documents. In each co-training round, both score the
whole unlabelled corpus on the cluster, and each is retrained with the other's most confident pseudo-labels. Finally,
their calibrated log-odds are combined to score every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.llm.batches import compute_offsets
from starphrase.llm.quality_features import TOKEN_BITS, VIEWS, build_document_views
from starphrase.operators.ranking import top_n_per_group
from starphrase.workers import Batches, map_batches
from starphrase.workspace import Scratch, materialize

# Every Nth labelled document is held out of training and used for calibration.
CALIBRATION_STEP = 4
# Each token's log-odds are shrunk towards zero by this many standard errors (soft thresholding).
STANDARD_ERRORS = 2.5
CUT_QUANTILES = (0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98)
MAX_DEVIATIONS = 6
RIDGE_PENALTY = 1.0
TOLERANCE = 1e-6


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    max_labelled: int = 20_000,
    exchanges: int = 3,
    per_exchange: int = 250,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Predict the probability of label 1 for every document and target.

    Conflicting labels and labels other than 0 and 1, including nulls, are treated as missing. With no labels, every
    score is 0.5. Null text is scored as empty text, and null metadata is a separate category. Ties in confidence are
    broken by id. Rows with a null id are dropped, duplicate ids keep the row whose text sorts last, other columns
    are ignored, and an empty ``docs`` gives an empty result.

    Args:
        labels: ``doc_id`` and a column for each of ``targets``.
        metadata: the page metadata columns of ``docs``.
        max_labelled: maximum number of labelled documents to train on, sampled by a hash of their ids.
        per_exchange: maximum number of documents per class that one view pseudo-labels for the other in each round.
        min_confidence: minimum calibrated probability of a pseudo-label.

    Returns:
        ``doc_id`` and, for each target, ``<target>_score`` and a per-view ``<target>_<view>_score``.
    """
    spark = docs.sparkSession
    with Scratch(spark, "quality") as scratch:
        views = scratch.store(build_document_views(docs, metadata))
        labelled = scratch.store(
            _get_consistent_labels(labels, targets).join(
                views.select("doc_id"), "doc_id", "left_semi"
            )
        )
        sample = _collect_with_views(
            views, labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        trainers = [
            _CoTrainer(sample, target_idx) for target_idx in range(len(targets))
        ]

        selected_ids = np.empty(0, np.int64)
        for _ in range(exchanges):
            models = spark.sparkContext.broadcast(
                [trainer.fit() for trainer in trainers]
            )
            select_candidates = partial(
                _select_pseudo_labels, models, selected_ids, min_confidence
            )
            candidates = map_batches(
                views,
                select_candidates,
                "doc_id bigint, target bigint, view string, label boolean, margin double",
            )
            # Avoid a broadcast join: the labels grow with the corpus, and compression makes Spark underestimate them.
            with_labels = candidates.join(
                labelled.hint("shuffle_hash"), "doc_id", "left"
            )
            unlabelled = with_labels.filter(F.col("labels")[F.col("target")].isNull())
            order = [F.desc("margin"), F.asc("doc_id")]
            most_confident = top_n_per_group(
                unlabelled, ["target", "view", "label"], order, per_exchange
            )
            pseudo_labels = _collect_with_views(
                views, most_confident.select("doc_id", "target", "view", "label")
            )
            models.destroy()
            if not len(pseudo_labels):
                break
            selected_ids = np.union1d(selected_ids, pseudo_labels["doc_id"])
            for trainer in trainers:
                trainer.learn(pseudo_labels)

        models = spark.sparkContext.broadcast([trainer.fit() for trainer in trainers])
        names = [
            f"{name}_score"
            for target in targets
            for name in (target, *[f"{target}_{view}" for view in VIEWS])
        ]
        schema = ", ".join(["doc_id bigint", *[f"`{name}` double" for name in names]])
        return materialize(
            map_batches(views, partial(_score_batches, models, names), schema)
        )


def _get_consistent_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and a ``labels`` array with one entry per target, null if missing or conflicting."""
    values = [F.col(f"`{target}`").try_cast("double") for target in targets]
    values = [F.when(value.isin(0, 1), value) for value in values]
    consistent = F.array(
        *[F.when(F.min(value) == F.max(value), F.min(value)) for value in values]
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        consistent.alias("labels")
    )
    return doc_labels.filter(F.array_max("labels").isNotNull())


def _collect_with_views(views: DataFrame, small_df: DataFrame) -> pa.Table:
    """Join a DataFrame of bounded size to the document views and collect it in a deterministic order."""
    order = [
        (name, "ascending")
        for name in ("doc_id", "target", "view")
        if name in small_df.columns
    ]
    return views.join(F.broadcast(small_df), "doc_id").toArrow().sort_by(order)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    design: np.ndarray, labels: np.ndarray, offset: np.ndarray | float = 0.0
) -> np.ndarray:
    """Fit ridge logistic regression with a fixed log-odds ``offset``, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = offset + design @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    while True:
        predicted = _sigmoid(offset + design @ weights)
        previous_loss = loss(weights)
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (predicted - labels) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if not previous_loss - loss(weights) > TOLERANCE:
            return weights


def _flatten_list_column(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = rows[name].combine_chunks()
    return column.flatten().to_numpy(), column.value_lengths().to_numpy()


class _ViewClassifier:
    """Logistic regression on a view's numeric features and the naive Bayes log-odds of its tokens."""

    def __init__(self, view: str, rows: pa.Table, labels: np.ndarray):
        self._view, self._weights = view, None
        if not len(rows):
            return
        tokens, lengths = _flatten_list_column(rows, f"{view}_tokens")
        is_positive = np.repeat(labels == 1, lengths)
        # Additive smoothing: one pseudo-count per token, split between the classes according to the prior.
        prior = (labels.sum() + 1) / (len(labels) + 2)
        pos_counts = np.bincount(tokens[is_positive], minlength=2**TOKEN_BITS) + prior
        neg_counts = (
            np.bincount(tokens[~is_positive], minlength=2**TOKEN_BITS) + 1 - prior
        )
        log_odds = np.log(pos_counts / prior) - np.log(neg_counts / (1 - prior))
        shrinkage = STANDARD_ERRORS * np.sqrt(1 / pos_counts + 1 / neg_counts)
        self._evidence = (
            np.sign(log_odds) * np.maximum(0, np.abs(log_odds) - shrinkage)
        ).astype(np.float32)

        features = self._numbers(rows)
        self._mean = features.mean(axis=0)
        self._spread = features.std(axis=0) + TOLERANCE
        self._cuts = np.quantile(features, CUT_QUANTILES, axis=0)
        self._weights = _fit_logistic(self._design(features), labels)

    def log_odds(self, rows: pa.Table) -> np.ndarray:
        if self._weights is None or not len(rows):
            return np.zeros(len(rows))
        return (self._design(self._numbers(rows)) * self._weights).sum(axis=1)

    def _numbers(self, rows: pa.Table) -> np.ndarray:
        """Return the view's numeric features, followed by the maximum, minimum and mean token log-odds."""
        tokens, lengths = _flatten_list_column(rows, f"{self._view}_tokens")
        evidence = self._evidence.take(tokens)
        has_tokens = lengths > 0
        summary = np.zeros((len(rows), 3))
        for column, reducer in enumerate((np.maximum, np.minimum, np.add)):
            summary[has_tokens, column] = reducer.reduceat(
                evidence, compute_offsets(lengths[has_tokens])[:-1]
            )
        summary[has_tokens, -1] /= lengths[has_tokens]
        return np.hstack(
            [
                _flatten_list_column(rows, f"{self._view}_numbers")[0].reshape(
                    len(rows), -1
                ),
                summary,
            ]
        )

    def _design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix. Quantile indicators let the model penalize both low and high feature values."""
        z_scores = np.clip(
            (features - self._mean) / self._spread, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        return np.hstack(
            [
                np.ones((len(features), 1)),
                z_scores,
                *[features > threshold for threshold in self._cuts],
            ]
        )


class _Calibration:
    """Platt scaling of a sum of log-odds. With little data, regularization keeps it close to the unscaled sum."""

    def __init__(
        self, terms: Sequence[np.ndarray], labels: np.ndarray, offset: float = 0.0
    ):
        self._offset = offset
        self._weights = _fit_logistic(
            np.column_stack([np.ones(len(labels)), *terms]), labels, sum(terms) + offset
        )

    def log_odds(self, terms: Sequence[np.ndarray]) -> np.ndarray:
        scaled = [(1 + weight) * term for weight, term in zip(self._weights[1:], terms)]
        return self._offset + self._weights[0] + sum(scaled)


class _MultiViewModel:
    """An ensemble of one classifier per view, calibrated on held-out labels."""

    def __init__(
        self,
        classifiers: Sequence[_ViewClassifier],
        held_out: pa.Table,
        labels: np.ndarray,
    ):
        self._views = [
            (clf, _Calibration([clf.log_odds(held_out)], labels)) for clf in classifiers
        ]
        # Both views include the prior log-odds, so subtract them once to avoid double counting.
        prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self.combination = _Calibration(
            self.view_log_odds(held_out), labels, offset=-prior_log_odds
        )

    def view_log_odds(self, rows: pa.Table) -> list[np.ndarray]:
        return [
            calibration.log_odds([classifier.log_odds(rows)])
            for classifier, calibration in self._views
        ]


class _CoTrainer:
    """Per-view training sets for one target: the ground-truth labels plus the other view's pseudo-labels."""

    def __init__(self, sample: pa.Table, target: int):
        labels = np.array(
            [doc_labels[target] for doc_labels in sample["labels"].to_pylist()],
            np.float64,
        )
        labelled_idx = np.flatnonzero(~np.isnan(labels))
        is_held_out = np.arange(1, len(labelled_idx) + 1) % CALIBRATION_STEP == 0
        held_out_idx = labelled_idx[is_held_out]
        train_idx = labelled_idx[~is_held_out]
        self._target = target
        self._held_out = (sample.take(held_out_idx), labels[held_out_idx])
        self._examples = {
            view: (self._view_of(sample, view).take(train_idx), labels[train_idx])
            for view in VIEWS
        }

    def learn(self, pseudo_labels: pa.Table) -> None:
        """Extend each view's training set with the documents pseudo-labelled by the other view."""
        for view, (rows, labels) in self._examples.items():
            new = pseudo_labels.filter(
                (pseudo_labels["target"].to_numpy() == self._target)
                & (pseudo_labels["view"].to_numpy() != view)
            )
            self._examples[view] = pa.concat_tables(
                [rows, self._view_of(new, view)]
            ), np.append(labels, new["label"])

    def fit(self) -> _MultiViewModel:
        return _MultiViewModel(
            [_ViewClassifier(view, *self._examples[view]) for view in VIEWS],
            *self._held_out,
        )

    @staticmethod
    def _view_of(rows: pa.Table, view: str) -> pa.Table:
        return rows.select([f"{view}_numbers", f"{view}_tokens"])


def _select_pseudo_labels(
    models: Broadcast, taken: np.ndarray, min_confidence: float, batches: Batches
) -> Batches:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        doc_ids = batch["doc_id"].to_numpy()
        is_eligible = ~np.isin(doc_ids, taken)
        for target, model in enumerate(models.value):
            for view, log_odds in zip(VIEWS, model.view_log_odds(rows)):
                confident_idx = np.flatnonzero(
                    is_eligible & (_sigmoid(np.abs(log_odds)) >= min_confidence)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[confident_idx],
                        "target": pa.repeat(target, len(confident_idx)),
                        "view": pa.repeat(view, len(confident_idx)),
                        "label": log_odds[confident_idx] > 0,
                        "margin": np.abs(log_odds[confident_idx]),
                    }
                )


def _score_batches(
    models: Broadcast, names: Sequence[str], batches: Batches
) -> Batches:
    for batch in batches:
        columns = [batch["doc_id"]]
        for model in models.value:
            view_log_odds = model.view_log_odds(pa.Table.from_batches([batch]))
            columns += map(
                _sigmoid, [model.combination.log_odds(view_log_odds), *view_log_odds]
            )
        yield pa.record_batch(columns, ["doc_id", *names])
