from itertools import accumulate

from pyspark.sql import functions as F

from sitepulse.llm import permutations
from sitepulse.session import temporary_settings
from tests.support import to_sorted_tuples


def test_offsets_are_contiguous_and_independent_of_slice_count(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id % 2 AS side", "id", "1 + id % 5 AS size")

    def compute_offsets() -> list[tuple]:
        offsets_df = permutations.with_shuffled_offset(
            df, ["side"], ["id"], F.col("size"), 1, "at"
        )
        return to_sorted_tuples(offsets_df.select("side", "at", "size", "id"))

    baseline = compute_offsets()
    for group in baseline[:1500], baseline[1500:]:
        _, starts, sizes, ids = zip(*group)
        assert list(starts) == [0, *accumulate(sizes)][:-1] and list(ids) != sorted(ids)

    monkeypatch.setattr(permutations, "FEWEST_SLICES", 1)
    for partitions in 1, 20:
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            assert compute_offsets() == baseline
