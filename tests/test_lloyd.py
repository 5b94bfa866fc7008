"""Property-based tests of single-task k-means on small inputs, duplicates and extreme values."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas import DataFrame

from sitepulse.operators.fitting import build_fit_coroutine, run_local_fit
from sitepulse.operators.lloyd import KMeansParams
from tests.brute_force import FEATURE_COLUMNS, check_model

VALUES = st.sampled_from([0.0, -0.0, 1e-40, 0.005, 22.1, 22.2, 76.0, -4.0, 3e38])
POINTS = st.lists(st.tuples(*[VALUES] * len(FEATURE_COLUMNS)), min_size=1, max_size=8)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(POINTS, st.integers(1, 4), st.integers(1, 5), st.integers(-(2**63), 2**63 - 1))
def test_fit_converges_with_one_center_per_distinct_point_up_to_k(
    rows, n_copies, k, seed
):
    points = np.float32(rows + rows[::2] * (n_copies - 1)).astype(np.float64)
    fit = build_fit_coroutine(KMeansParams(k, seed, tolerance=0), silhouette=True)
    model = run_local_fit(
        fit, points.T.copy(), np.random.default_rng(0).random(len(points))
    )
    clusters = DataFrame(model["centers"], columns=FEATURE_COLUMNS).reset_index(
        names="cluster_no"
    )
    metrics = {
        "n_points": model["sizes"],
        "cost": model["costs"],
        "n_total": len(points),
    }
    cost_reduction = check_model(
        clusters.assign(**metrics, silhouette=model["silhouette"]), points, k
    )
    assert cost_reduction <= 1e-9
