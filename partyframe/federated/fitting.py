"""Fit the global model to labelled samples and evaluate it per party."""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.linalg import norm
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, when

from partyframe.arrow import to_vectors
from partyframe.federated.blocks import condense, merge_blocks, to_matrix
from partyframe.federated.coordinator import AggregatedUpdate, Coordinator
from partyframe.federated.rules import least_squares, with_data_transform
from partyframe.functions import vectors
from partyframe.operators.joins import join_lookup
from partyframe.storage.workspace import materialize

log = logging.getLogger(__name__)

MIN_PARTY_SAMPLES = 20
# A linear combination of features below this fraction of their magnitude is rounding error, not signal.
_ROUNDING_TOLERANCE = 1e-14
# Smallest eigenvalues, relative to the largest, that second moments and gradient differences can resolve.
_MOMENT_RESOLUTION = 1e-12
_CURVATURE_RESOLUTION = 1e-8
# Finite-difference step sizes, relative to the expected Newton step.
_PROBE, _FINE_PROBE = 1e-3, 1e-7
# Convergence counts as fast when a step is at most this fraction of the previous one.
_FAST_CONVERGENCE_RATIO = 1e-2
# Limits on the growth of a prediction's terms, and on the change in the prediction, when choosing minimum-norm weights.
_MAX_CANCELLING, _MAX_DRIFT = 100, 1e-2
# Relative changes in a sum and in a weight, respectively, that are lost to floating-point rounding.
_NEGLIGIBLE, _LAST_DIGIT = 1e-13, 4e-16


@dataclass(frozen=True)
class FitResult:
    """Fitted weights, the mean loss at the accepted weights after each round, and whether training converged."""

    weights: np.ndarray
    losses: list[float]
    total_samples: int
    converged: bool


def minimize(
    coordinator: Coordinator,
    width: int,
    max_rounds: int = 200,
    tolerance: float = 1e-9,
    target_loss: float = -np.inf,
    linear: bool = False,
) -> FitResult:
    """Minimize the loss of the coordinator's rule with Newton's method, starting from zero weights.

    Each round evaluates gradients at the weights and at ``width`` nearby points in a single pass over the samples, and
    estimates the Hessian by finite differences. Parties still send only gradients, losses and counts. There is no
    learning rate to tune, and it takes a few passes where gradient descent takes hundreds. Intended for models with up
    to a few hundred weights. A rule that reports no loss must be the gradient of a convex loss; its losses are NaN.

    A ``linear`` rule depends on the weights only through the predictions, as least squares does. The parties then work
    in whitened coordinates, so neither offsets nor extreme outliers reduce precision.

    Training stops when the steps shrink quickly and the next step's predicted decrease is below ``tolerance`` relative
    to the loss, or to the first step's predicted decrease if there is no loss. It also stops when the loss reaches
    ``target_loss``.
    """
    linear = linear or coordinator.is_condensed
    axes, null_axes = _compute_whitening_axes(coordinator, width)
    axes, probe_ratio = (
        (axes, _FINE_PROBE) if linear else (np.vstack([axes, null_axes]), _PROBE)
    )
    weights = np.zeros(width)
    step = np.zeros(len(axes))
    probe_size = _PROBE
    losses, step_norms = [], []
    for round_no in range(1, max_rounds + 1):
        trial_weights = weights + step @ axes
        update = _probe_gradients(
            coordinator, trial_weights, axes * probe_size, linear, round_no
        )
        loss = float(update.losses[0])
        gradients = update.gradients / probe_size
        if not losses and not np.isfinite(gradients).all():
            raise ValueError(
                "the local rule must give finite gradients near zero weights"
            )
        is_accepted = not losses or _is_descent(
            losses[-1], loss, -step_norms[-1] * norm(step), gradients[0] @ step
        )
        losses.append(loss if is_accepted else losses[-1])
        log.info("round %d: loss %.6g", round_no, losses[-1])

        if is_accepted:
            # The Hessian is the identity in the new basis, so the Newton step is the negative gradient.
            preconditioner = _inverse_sqrt((gradients[1:] - gradients[0]) / probe_size)
            weights = trial_weights
            axes = preconditioner @ axes
            step = -preconditioner @ gradients[0]
            step_norms.append(norm(step))
        else:
            step = step / 4
        probe_size = max(probe_ratio * norm(step), _NEGLIGIBLE * step_norms[0])

        # An extreme outlier can keep steps small for many rounds, but they only shrink quickly near the minimum.
        initial_loss, current_loss = np.nan_to_num(
            np.abs([losses[0], losses[-1]]), nan=step_norms[0] ** 2
        )
        meets_tolerance = (
            step @ step <= tolerance * current_loss
            and step_norms[-1] <= _FAST_CONVERGENCE_RATIO * step_norms[-2:][0]
        )
        at_precision_limit = (
            step @ step <= _LAST_DIGIT**2 * initial_loss
            or (abs(step @ axes) <= _LAST_DIGIT * abs(weights)).all()
        )
        if converged := bool(
            meets_tolerance or at_precision_limit or losses[-1] <= target_loss
        ):
            break
    else:
        log.warning("the loss was still falling after %d rounds", max_rounds)
    return FitResult(weights, losses, update.total_samples, converged)


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return each party's ``num_predictions``, ``num_labelled`` and mean squared error ``mse`` over labelled rows."""
    residual = when(vectors.is_finite(col("label")), col("prediction") - col("label"))
    return predictions.groupBy("party_id").agg(
        count("*").alias("num_predictions"),
        count(residual).alias("num_labelled"),
        avg(residual * residual).alias("mse"),
    )


def compare_local_and_global_models(
    samples: DataFrame, width: int, min_samples: int = MIN_PARTY_SAMPLES
) -> DataFrame:
    """Compare the MSE of the global and local least-squares models on each party's rows.

    ``samples`` must be usable, labelled and of one width. Parties below ``min_samples`` contribute to the global model
    but are omitted from the result, as their local models would overfit. Both errors are exact and computed in one pass.
    """

    @arrow_udf("array<double>")
    def fit_weights(cells: pa.Array) -> pa.Array:
        matrices = (to_matrix(block, width + 1) for block in cells)
        return pa.array(
            [
                _solve_least_squares(matrix[:, :-1], matrix[:, -1])
                for matrix in matrices
            ],
            pa.list_(pa.float64()),
        )

    @arrow_udf("double")
    def sum_squared_errors(cells: pa.Array, model_weights: pa.Array) -> pa.Array:
        pairs = zip(cells, to_vectors(model_weights))
        residuals = (
            to_matrix(block, width + 1) @ np.append(weights, -1.0)
            for block, weights in pairs
        )
        return pa.array([residual @ residual for residual in residuals], pa.float64())

    blocks = materialize(condense(samples, [width], labelled=True), "blocks")
    global_model = merge_blocks(blocks, []).select(
        "width", fit_weights("cells").alias("shared")
    )
    return join_lookup(
        blocks.filter(col("num_samples") >= min_samples), global_model, ["width"]
    ).select(
        "party_id",
        "num_samples",
        (sum_squared_errors("cells", "shared") / col("num_samples")).alias(
            "shared_mse"
        ),
        (sum_squared_errors("cells", fit_weights("cells")) / col("num_samples")).alias(
            "local_mse"
        ),
    )


def _project_onto_axes(coordinator: Coordinator, axes: np.ndarray) -> Coordinator:
    """Return a coordinator whose parties project their features onto ``axes`` before applying the rule."""
    rule = with_data_transform(
        coordinator.rule, lambda data: data._replace(features=data.features @ axes.T)
    )
    return replace(coordinator, rule=rule)


def _probe_gradients(
    coordinator: Coordinator,
    weights: np.ndarray,
    offsets: np.ndarray,
    linear: bool,
    round_no: int,
) -> AggregatedUpdate:
    """Return the averaged updates at ``weights`` and at each offset from them, with gradients along the ``offsets``."""
    if not linear:
        update = coordinator.ask(np.vstack([weights, weights + offsets]), round_no)
        return replace(update, gradients=update.gradients @ offsets.T)
    coefficients = np.eye(len(offsets) + 1)
    coefficients[:, 0] = 1
    update = _project_onto_axes(coordinator, np.vstack([weights, offsets])).ask(
        coefficients, round_no
    )
    return replace(update, gradients=update.gradients[:, 1:])


def _compute_whitening_axes(
    coordinator: Coordinator, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitening axes and a null-space basis of the features, both as rows of weights.

    Predictions along the whitening axes are uncorrelated with mean square 1; along the null space they are always 0.

    Second moments square the condition number, so one pass cannot distinguish a small eigenvalue from zero. Such axes
    are rescaled and the moments recomputed until each is either resolved or found to be rounding error.
    """
    # Without labels, the least-squares gradients at the unit vectors are the features' second moments.
    unlabelled = replace(
        coordinator,
        rule=with_data_transform(
            least_squares(), lambda data: data._replace(labels=None)
        ),
    )

    def compute_moments(axes: np.ndarray) -> np.ndarray:
        return _project_onto_axes(unlabelled, axes).ask(np.eye(len(axes))).gradients

    prescale = np.ones(width)
    moments = compute_moments(np.diag(prescale))
    if not np.isfinite(moments).all():
        prescale[~np.isfinite(moments.diagonal())] = 1e-200
        moments = compute_moments(np.diag(prescale))
    rms = np.sqrt(moments.diagonal())
    rms[rms == 0] = 1.0
    axes, moments, null_axes = (
        np.diag(prescale / rms),
        moments / rms / rms[:, None],
        np.empty((0, width)),
    )
    while True:
        eigenvalues, eigenvectors = np.linalg.eigh(moments)
        axes = (
            eigenvectors / np.sqrt(eigenvalues.clip(min=_MOMENT_RESOLUTION))
        ).T @ axes
        in_null_space = norm(axes * rms / prescale, axis=1) > 1 / _ROUNDING_TOLERANCE
        axes, null_axes = axes[~in_null_space], np.vstack(
            [null_axes, axes[in_null_space]]
        )
        if (eigenvalues[~in_null_space] > np.sqrt(_MOMENT_RESOLUTION)).all():
            break
        moments = compute_moments(axes)
    null_basis, _ = np.linalg.qr(null_axes.T)
    if not (len(null_axes) and len(axes)):
        return axes, null_basis.T
    # Projecting out the null space selects the minimum-norm weights among equally good ones. Skip the projection if it
    # would cause catastrophic cancellation in the predictions, or if its rounding error would noticeably change them.
    min_norm_axes = axes - axes @ null_basis @ null_basis.T
    cancellation_ratios = norm(min_norm_axes * rms / prescale, axis=1) / norm(
        axes * rms / prescale, axis=1
    )
    is_stable = (cancellation_ratios < _MAX_CANCELLING).all() and compute_moments(
        min_norm_axes - axes
    ).trace() < _MAX_DRIFT**2
    return min_norm_axes if is_stable else axes, null_basis.T


def _inverse_sqrt(hessian: np.ndarray) -> np.ndarray:
    """Return the Hessian's inverse square root, using absolute eigenvalues so that steps remain descent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num((hessian + hessian.T) / 2))
    eigenvalues = np.abs(eigenvalues)
    floor = _CURVATURE_RESOLUTION * eigenvalues.max() if eigenvalues.any() else 1.0
    return eigenvectors / np.sqrt(eigenvalues.clip(min=floor)) @ eigenvectors.T


def _is_descent(
    previous_loss: float, loss: float, previous_slope: float, slope: float
) -> bool:
    """Return whether a step reduced the loss, using its endpoint slopes if the losses are missing or too close."""
    if np.isnan(previous_loss) or abs(loss - previous_loss) <= _NEGLIGIBLE * abs(
        previous_loss
    ):
        return slope < -previous_slope / 2
    return loss < previous_loss


def _solve_least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return least-squares weights. Columns are normalized first so that a tiny feature is not treated as redundant."""
    scales = np.linalg.norm(features, axis=0)
    scales[scales == 0] = 1.0
    return np.linalg.lstsq(features / scales, labels, rcond=1e-12)[0] / scales
