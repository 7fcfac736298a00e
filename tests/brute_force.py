"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np


def roc_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return float(len(positives) > 0)
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def pr_auc(labels, scores) -> float:
    """Return the trapezoidal precision-recall AUC, using each distinct score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    if not labels.any():
        return 0.0
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    recall = [0.0] + [subset.sum() / labels.sum() for subset in flagged_labels]
    precision = [flagged_labels[0].mean()] + [
        subset.mean() for subset in flagged_labels
    ]
    return float(np.sum(np.diff(recall) * np.add(precision[1:], precision[:-1]) / 2))


def naive_bayes_log_odds(train_features, train_labels, features) -> np.ndarray:
    """Return multinomial naive Bayes log odds, with Laplace smoothing and features clipped at 0."""
    joint_log_likelihoods = []
    for label in (0, 1):
        class_features = np.maximum(train_features[train_labels == label], 0)
        prior = (len(class_features) + 1) / (len(train_labels) + 2)
        weights = (class_features.sum(axis=0) + 1) / (
            class_features.sum() + features.shape[1]
        )
        joint_log_likelihoods.append(
            np.log(prior) + np.maximum(features, 0) @ np.log(weights)
        )
    return joint_log_likelihoods[1] - joint_log_likelihoods[0]


def log_loss(design_matrix, labels, coefficients) -> float:
    return float(
        np.mean(np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefficients)))
    )


def min_log_loss(design_matrix, labels) -> float:
    """Return the minimum logistic regression loss, found with the damped Newton method."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (labels - probabilities), rcond=None
        )[0]
        candidates = [coefficients + step / 2**halvings for halvings in range(20)]
        coefficients = min(
            candidates, key=lambda coefs: log_loss(design_matrix, labels, coefs)
        )
    return log_loss(design_matrix, labels, coefficients)
