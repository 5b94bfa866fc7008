"""Route whole batches to successive model generations by a running count of valid readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.ordered import with_running_sum
from sitepulse.operators.prepare import has_finite_measures
from sitepulse.schema import BATCH_KEY, GENERATION_LIMITS, GENERATIONS
from sitepulse.workspace import checkpoint, lookup


def check_generation(generation: str) -> None:
    if generation not in GENERATIONS:
        raise ValueError(
            f"Unknown generation {generation!r}; use one of {', '.join(GENERATIONS)}"
        )


def check_limits(limits: Sequence[int]) -> None:
    if len(limits) != len(GENERATIONS) or list(limits) != sorted(limits):
        raise ValueError(
            f"Give {len(GENERATIONS)} generation limits in ascending order"
        )


def generation_for(
    total_rows: Column, limits: Sequence[int] = GENERATION_LIMITS
) -> Column:
    """Return the first generation whose limit is at least the running count, or null if none is."""
    check_limits(limits)
    return F.coalesce(
        *(F.when(total_rows <= n, name) for name, n in zip(GENERATIONS, limits))
    )


def count_batch_readings(valid_readings: DataFrame) -> DataFrame:
    """Count valid readings per batch and flag fittable batches. Empty batches are omitted."""
    return valid_readings.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("n_rows"),
        F.bool_and(has_finite_measures()).alias("fittable"),
    )


def with_running_count(batches: DataFrame) -> DataFrame:
    """Add ``total_rows``, the site's count of valid readings up to and including each batch."""
    return with_running_sum(
        batches, ["site_id"], ["batch_no"], F.col("n_rows"), "total_rows"
    )


def route_site_batches(
    valid_readings: DataFrame, limits: Sequence[int] = GENERATION_LIMITS
) -> DataFrame:
    """Return one row per batch, with a generation assigned by its site's running count."""
    totals = with_running_count(count_batch_readings(valid_readings))
    return totals.withColumn("generation", generation_for(F.col("total_rows"), limits))


def route_fleet_batches(valid_readings: DataFrame) -> DataFrame:
    """Return one row per batch, routed in fleet-wide landing order to equal-share generations."""
    batches = checkpoint(
        valid_readings.groupBy(*BATCH_KEY).agg(
            F.min("landed_at").alias("landed_at"), F.count("*").alias("n_rows")
        )
    )
    n_total = batches.agg(F.sum("n_rows")).first()[0] or 0
    limits = [
        n_total * (index + 1) // len(GENERATIONS) for index in range(len(GENERATIONS))
    ]
    totals = with_running_sum(
        batches, [], ["landed_at", *BATCH_KEY], F.col("n_rows"), "total_rows"
    )
    return totals.withColumn("generation", generation_for(F.col("total_rows"), limits))


def assign_generations(valid_readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each batch's generation to its readings, dropping batches without one."""
    assignments = routes.filter(F.col("generation").isNotNull()).select(
        *BATCH_KEY, "generation"
    )
    return valid_readings.join(lookup(assignments), list(BATCH_KEY))


def build_training_sets(
    valid_readings: DataFrame,
    limits: Sequence[int] = GENERATION_LIMITS,
    cumulative: bool = False,
) -> DataFrame:
    """Return the training readings for each site and generation.

    A batch with an infinite measure counts toward the limits but is excluded. Sets are disjoint
    unless ``cumulative`` is set, which adds each reading to all later sets as ``inherited``.
    """
    assigned = assign_generations(
        valid_readings, route_site_batches(valid_readings, limits).filter("fittable")
    )
    if not cumulative:
        return assigned
    generations = F.lit(list(GENERATIONS))
    position = F.array_position(generations, F.col("generation")).cast("int")
    exploded = F.posexplode(F.slice(generations, position, len(GENERATIONS))).alias(
        "age", "generation"
    )
    return (
        assigned.select(*valid_readings.columns, exploded)
        .withColumn("inherited", F.col("age") > 0)
        .drop("age")
    )


def summarize_training_coverage(
    routes: DataFrame, limits: Sequence[int] = GENERATION_LIMITS
) -> DataFrame:
    """Count each site's valid readings by outcome and report its remaining training capacity."""
    is_routed = F.isnotnull("generation")
    outcomes = {
        "n_trained": is_routed & F.col("fittable"),
        "n_failed": is_routed & ~F.col("fittable"),
        "n_past_limit": ~is_routed,
    }
    return routes.groupBy("site_id").agg(
        F.sum("n_rows").alias("n_valid"),
        *(
            F.sum(F.col("n_rows") * cond.cast("int")).alias(name)
            for name, cond in outcomes.items()
        ),
        F.count_distinct(F.when(F.col("fittable"), F.col("generation"))).alias(
            "n_generations"
        ),
        F.greatest(limits[-1] - F.sum("n_rows"), F.lit(0)).alias("n_room_left"),
    )
