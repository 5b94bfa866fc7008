"""Tests for removing withdrawn devices from archived results."""

import numpy as np

from sitepulse.plans import results
from sitepulse.sources.archive import (
    REFITTED,
    archive_results,
    read_archive,
    withdraw_devices,
)
from tests import brute_force
from tests.brute_force import (
    FEATURE_COLUMNS,
    to_feature_matrix,
    find_nearest_centers,
    select,
)
from tests.made_up_tables import as_arrow
from tests.support import get_sample_data_dir, to_sorted_tuples


def test_affected_result_sets_match_lloyd_warm_started_from_stored_clusters(spark):
    data_dir = get_sample_data_dir("sf0.01")
    stored = select(data_dir, "SELECT * FROM scored_readings").set_index("result_id")
    actual = results.withdraw_device(spark, data_dir).toPandas().set_index("result_id")
    assert sorted(actual.index) == sorted(
        stored.index[stored.device != results.UNCONFIGURED_DEVICE]
    )
    assert 0 < actual.affected.mean() < 1
    for _, group in stored.groupby(["site_id", "generation"]):
        remaining = group[group.device != results.UNCONFIGURED_DEVICE]
        points = remaining[np.isfinite(to_feature_matrix(remaining)).all(axis=1)]
        expected = remaining.prediction.to_dict()
        if len(remaining) < len(group):
            expected = {}
            if len(points):
                init_centers = (
                    points[FEATURE_COLUMNS]
                    .astype(float)
                    .groupby(points.prediction)
                    .mean()
                )
                centers, _ = brute_force.run_lloyd(
                    to_feature_matrix(points), to_feature_matrix(init_centers)
                )
                expected = dict(
                    zip(
                        points.index,
                        init_centers.index[
                            find_nearest_centers(to_feature_matrix(points), centers)[0]
                        ],
                    )
                )
        assert actual.new_prediction[remaining.index].dropna().to_dict() == expected
        assert set(actual.affected[remaining.index]) <= {len(remaining) < len(group)}


def test_withdrawal_drops_empty_result_sets_and_is_idempotent(spark, store):
    rows = [
        dict.fromkeys(FEATURE_COLUMNS, 1.0)
        | {
            "result_id": n,
            "site_id": site,
            "generation": "old",
            "device": device,
            "prediction": 7,
        }
        for n, (site, device) in enumerate(
            [(1, "bad"), (2, "bad"), (2, None), (3, "good")]
        )
    ]
    archive_results(store, spark.createDataFrame(as_arrow("scored_readings", rows)))
    for _ in range(2):
        withdraw_devices(store, ["bad"])
    remaining_df = read_archive(store).select("result_id", "prediction", "delivery")
    assert to_sorted_tuples(remaining_df) == [(2, 7, 1), (3, 7, 0)]
    assert store.last_number() == 1 and store.read(REFITTED).first().numbers == [7]
