"""K-Means training plans: per site and generation, per batch, per device and fleet-wide."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.geometry import center_to_columns
from sitepulse.operators import generations, kmeans, model_variants, scoring
from sitepulse.operators.cluster_boxes import learn_boxes
from sitepulse.operators.kmeans import model_clusters
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.models import get_latest_models
from sitepulse.operators.prepare import (
    drop_null_devices,
    points,
    filter_points_in_ranges,
    valid_readings,
)
from sitepulse.operators.result_queries import filter_by_weather
from sitepulse.operators.sampling import sample_exactly
from sitepulse.plans.common import (
    TARGET_WEATHER,
    read_sensor_readings,
    create_store,
    saved_models,
)
from sitepulse.schema import (
    BATCH_KEY,
    GENERATION_LIMITS,
    MEASURES,
    SET_KEY,
    TYPED_SCHEMA,
    WIRE_FIELDS,
)
from sitepulse.sources.batch_files import watch_batch_folder
from sitepulse.sources.deliveries import DeliveryStore, Table
from sitepulse.sources.listings import write_listing
from sitepulse.sources.model_store import MODELS, save_fitted_models
from sitepulse.sources.result_files import ResultFiles
from sitepulse.sources.result_store import list_result_files, read_results
from sitepulse.sources.tables import read_table, stream_table, write_table
from sitepulse.streaming.all_stages import run_all_stages
from sitepulse.streaming.backlog import BacklogScoring
from sitepulse.streaming.consumer import Consumer
from sitepulse.streaming.takeover import take_over
from sitepulse.streaming.tracing import trace_messages
from sitepulse.streaming.training import LEDGER, REFITS, LandedTraining, Training
from sitepulse.workspace import checkpoint, new_temp_path, apply_join_hint

_LOG = logging.getLogger(__name__)

TEMPERATURE_BAND = {"temp": {"min": 22.0, "max": 22.1}}

FLEET_RESULTS = Table(
    "fleet_results",
    f"reading_id bigint, site_id bigint, {TYPED_SCHEMA}, prediction int, generation string",
    keys=("generation",),
    partition_by=("generation",),
)

_CLUSTER = ("cluster_no", *MEASURES, "n_points")
_CLUSTER_WITH_COST = (*_CLUSTER, "cost", "n_total")


def _read_fleet_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(read_sensor_readings(spark, data_dir)).select("reading_id", *MEASURES)


def _save_models(models: DataFrame, **kwargs) -> DataFrame:
    return save_fitted_models(
        models, new_temp_path(models.sparkSession, "models"), **kwargs
    )


def _run_training_job(spark: SparkSession, data_dir: str) -> DeliveryStore:
    job = Training(create_store(spark, "training"))
    return job.catch_up(stream_table(spark, data_dir, "batch_files")).store


def train_generations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the batch files and return its results with silhouette scores."""
    store = _run_training_job(spark, data_dir)
    silhouettes = apply_join_hint(store.read(REFITS).select(*SET_KEY, "silhouette"))
    return (
        read_results(store)
        .join(silhouettes, list(SET_KEY))
        .select(
            "file_id", "pos", *SET_KEY, "device", *MEASURES, "prediction", "silhouette"
        )
    )


def train_and_score_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the batch files, then score every file with its site's current model."""
    job = BacklogScoring(
        create_store(spark, "file-scores"), _run_training_job(spark, data_dir)
    )
    scores = job.catch_up(stream_table(spark, data_dir, "batch_files")).scores()
    center_cols = center_to_columns(F.col("center"), "center_")
    return scores.select(
        *scores.drop("device", "model_id", "center").columns, *center_cols
    )


def list_trained_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the batch files and write a listing of the result files from that run."""
    listing = list_result_files(_run_training_job(spark, data_dir))
    saved_listing = write_listing(
        listing, new_temp_path(spark, "listing"), compressed=True
    )
    features = (
        F.col("features")[i].alias(f"feature_{i}") for i in range(len(MEASURES))
    )
    file_cols = "file_stem", "line_no", "file_rows"
    return saved_listing.select(
        *SET_KEY, *file_cols, *WIRE_FIELDS, *features, "prediction"
    )


def take_over_earlier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a run from its result files, resume training on landed batches and list the clusters.

    ``n_adopted`` and ``n_new`` count each generation's restored and newly ingested points.
    """
    job = LandedTraining(create_store(spark, "training"))
    lines = read_table(spark, data_dir, "result_lines")
    take_over(job, ResultFiles(lines, new_temp_path(spark, "damaged-files")))
    store = job.catch_up(stream_table(spark, data_dir, "sensor_readings")).store
    keys = list(SET_KEY)
    count_exprs = (
        F.sum(F.when(F.col("status") == status, F.col("n_rows")).otherwise(0)).alias(
            name
        )
        for name, status in (("n_adopted", "adopted"), ("n_new", "trained"))
    )
    source_counts = store.read(LEDGER).groupBy(keys).agg(*count_exprs)
    models = store.read(MODELS).join(
        store.read(REFITS).select(*keys, "sizes", "costs"), keys
    )
    return model_clusters(models.join(source_counts, keys)).select(
        *keys, *_CLUSTER, "n_adopted", "n_new"
    )


def trace_messages_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and the training job, and report each message's processing outcome."""
    consumer = Consumer(create_store(spark, "batches"))
    job = Training(create_store(spark, "training"))
    consumer.catch_up(stream_table(spark, data_dir, "topic_messages")).flush()
    job.catch_up(watch_batch_folder(spark, consumer.batch_folder))
    return trace_messages(
        read_table(spark, data_dir, "topic_messages"), consumer, job.store
    )


def csv_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV files and filter its output by the target weather."""
    lines = read_table(spark, data_dir, "csv_lines")
    return filter_by_weather(
        run_all_stages(lines, new_temp_path(spark, "stages")), **TARGET_WEATHER
    )


def fit_fleet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate a single three-cluster model on all sites' readings."""
    model = _save_models(
        kmeans.fit_clusters(_read_fleet_points(spark, data_dir), silhouette=True)
    )
    return model_clusters(model).select(*_CLUSTER_WITH_COST, "silhouette")


def clusters_for_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide model and assign clusters to readings between 22.0 and 22.1 degrees."""
    model = kmeans.fit_clusters(_read_fleet_points(spark, data_dir)).select("centers")
    band_points = filter_points_in_ranges(
        read_sensor_readings(spark, data_dir), TEMPERATURE_BAND
    )
    scored = scoring.score_with_model(band_points, model)
    center_cols = center_to_columns(F.col("centers")[F.col("prediction")], "center_")
    return scored.select("reading_id", "humidity", "temp", "prediction", *center_cols)


def fit_fleet_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild three successive fleet-wide generations, each with its model and scored readings."""
    fleet_points = checkpoint(points(read_sensor_readings(spark, data_dir)))
    routes = generations.route_fleet_batches(fleet_points)
    routed_points = generations.assign_generations(fleet_points, routes)
    generation_names = routes.select("generation").distinct()
    models = _save_models(
        kmeans.fit_large_groups(routed_points, generation_names, silhouette=True)
    )
    scored = scoring.score_with_models(routed_points, models, ["generation"])
    with create_store(spark, "fleet-results").delivery() as delivery:
        delivery.write(FLEET_RESULTS, scored)
    return model_clusters(models).select(
        "generation", *_CLUSTER_WITH_COST, "silhouette"
    )


def refit_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all refits per site and generation, returning centers and silhouette per batch."""
    readings = valid_readings(read_sensor_readings(spark, data_dir))
    training_sets = generations.build_training_sets(
        readings.select("reading_id", *BATCH_KEY, *MEASURES)
    )
    refits = kmeans.fit_cumulative_batches(
        training_sets, SET_KEY, max_group_rows=GENERATION_LIMITS[-1]
    )
    return model_clusters(refits).select(
        *BATCH_KEY,
        "cluster_no",
        "generation",
        "n_total",
        *MEASURES,
        "n_points",
        "silhouette",
    )


def per_batch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per batch, warning about batches that fail on an infinite measure."""
    readings = read_sensor_readings(spark, data_dir).select(
        "reading_id", *BATCH_KEY, *MEASURES
    )
    fitted = kmeans.fit_groups(valid_readings(readings), BATCH_KEY, census=readings)
    path = new_temp_path(spark, "batch-models")
    models = save_fitted_models(fitted, path)
    if n_failed := models.filter(F.isnull("centers")).count():
        _LOG.warning(
            "%d batches have an infinite measure and so no centers in %s",
            n_failed,
            path,
        )
    return model_clusters(models).select(*BATCH_KEY, *_CLUSTER_WITH_COST)


def fit_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters per device, as location differences mask its states in a shared model."""
    device_readings = drop_null_devices(read_sensor_readings(spark, data_dir))
    readings = device_readings.select("reading_id", "device", *MEASURES)
    models = kmeans.fit_groups(points(readings), ["device"], census=readings)
    return model_clusters(_save_models(models)).select("device", *_CLUSTER_WITH_COST)


def refine_fleet_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit one model on all sites' readings, warm-starting from the latest saved centers."""
    initial_model = get_latest_models(saved_models(spark, data_dir), [])
    model = _save_models(
        kmeans.refine_clusters(_read_fleet_points(spark, data_dir), initial_model),
        init_mode="saved",
    )
    return model_clusters(model).select(*_CLUSTER, "cost", "n_rounds")


def refine_site_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each site's latest model on that site's readings, checking convergence per site."""
    initial_models = get_latest_models(saved_models(spark, data_dir), ["site_id"])
    readings = read_sensor_readings(spark, data_dir).select("site_id", *MEASURES)
    refitted = kmeans.fit_groups(
        points(readings), ["site_id"], starts=initial_models, census=readings
    )
    models = _save_models(refitted, init_mode="saved")
    return model_clusters(models).select("site_id", *_CLUSTER, "n_rounds")


def fit_scaled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster standardized measures, so gases have the same weight as humidity and temperature."""
    model = model_variants.fit_standardized(_read_fleet_points(spark, data_dir))
    return model_clusters(_save_models(model)).select(*_CLUSTER_WITH_COST)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k from 2 to 6 by silhouette score and save the best model."""
    models = model_variants.compare_cluster_counts(_read_fleet_points(spark, data_dir))
    if best_model := models.filter("chosen").first():
        _save_models(models.filter("chosen"), params=KMeansParams(k=best_model.k))
    return model_clusters(models).select(
        "k", *_CLUSTER_WITH_COST, "silhouette", "chosen"
    )


def fit_clusters_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a uniform sample capped at the training limit, then score all points.

    Sampling avoids biasing the model toward the earliest readings.
    """
    fleet_points = _read_fleet_points(spark, data_dir)
    readings = read_sensor_readings(spark, data_dir)
    sample = sample_exactly(
        fleet_points, "reading_id", GENERATION_LIMITS[-1], census=readings
    )
    output_dir = new_temp_path(spark, "sampled-model")
    write_table(sample.select("reading_id"), f"{output_dir}/reading_ids")
    model = save_fitted_models(
        model_variants.fit_on_sample(fleet_points, sample), f"{output_dir}/model"
    )
    return model_clusters(model).select(*_CLUSTER_WITH_COST, "n_sampled")


def learn_cluster_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the latest model's clusters as up to 16 range filters usable as weather requests."""
    models = saved_models(spark, data_dir)
    return learn_boxes(
        scoring.score_with_latest_model(_read_fleet_points(spark, data_dir), models)
    )
