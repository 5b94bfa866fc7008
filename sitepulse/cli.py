"""Run a telemetry pipeline stage or a built-in query from the command line."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sitepulse.functions.ranges import WEATHER_BOUNDS, parse_weather_ranges
from sitepulse.operators.batching import BatchRule
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.result_queries import predictions_within, filter_by_weather
from sitepulse.plans import (
    clusters,
    ingestion,
    live,
    models,
    preparation,
    results,
    statistics,
    training,
)
from sitepulse.schema import GENERATION_LIMITS, GENERATIONS, TOPIC
from sitepulse.session import build_session
from sitepulse.sources import filesystem
from sitepulse.sources.archive import archive_results, read_archive, withdraw_devices
from sitepulse.sources.batch_files import as_landed_readings, watch_batch_folder
from sitepulse.sources.csv_files import read_csv_lines
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.sources.foreign_folder import ForeignFolder
from sitepulse.sources.listings import write_listing
from sitepulse.sources.model_folders import export_models, read_spark_ml_models
from sitepulse.sources.model_store import MODELS, upsert_models
from sitepulse.sources.producer import publish_csv
from sitepulse.sources.result_files import ResultFiles, read_result_lines
from sitepulse.sources.result_store import list_result_files, read_results
from sitepulse.sources.topics import FolderTopic, KafkaTopic, Topic
from sitepulse.streaming.all_stages import run_all_stages
from sitepulse.streaming.backlog import BacklogScoring
from sitepulse.streaming.consumer import Consumer
from sitepulse.streaming.job import StreamJob
from sitepulse.streaming.scoring import LiveScoring
from sitepulse.streaming.takeover import take_over
from sitepulse.streaming.tracing import trace_messages
from sitepulse.streaming.training import Training, read_refit_reports
from sitepulse.workspace import new_temp_path

QUERY_MODULES = (
    ingestion,
    preparation,
    training,
    live,
    models,
    clusters,
    statistics,
    results,
)
SWEEP_INTERVAL_SECONDS = 60


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sitepulse").setLevel(logging.INFO)
    try:
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except ValueError as error:
        parser.error(str(error))
    if result is not None and options.save:
        result.write.json(options.save, ignoreNullFields=False)
    elif result is not None:
        result.show(options.show, truncate=60)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish new readings from each site's CSV files to a topic."""
    publish_csv(read_csv_lines(spark, options.csv), _build_topic(options))


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Consume a topic into per-site batch files."""
    consumer = Consumer(
        DeliveryStore(spark, options.out), options.topic, _build_batch_rule(options)
    )
    _run_job(consumer, _build_topic(options).subscribe(spark), options)
    if options.flush:
        consumer.flush()


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train each site's model generations on its batch files."""
    job = _build_training(spark, options)
    file_stream, sweep = _read_batch_file_stream(spark, options)
    _run_job(job, file_stream, options, sweep)


def _take_over(spark: SparkSession, options: Namespace) -> None:
    """Import a previous run's result files so that training resumes where it stopped."""
    take_over(_build_training(spark, options), _load_result_files(spark, options))


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score the readings in batch files with each site's current model."""
    store = DeliveryStore(spark, options.out)
    training_store = DeliveryStore(spark, options.training)
    file_stream, sweep = _read_batch_file_stream(spark, options)
    if options.as_of_landing:
        job = LiveScoring(store, lambda: training_store.read_history(MODELS))
        _run_job(job, as_landed_readings(file_stream), options, sweep)
    else:
        _run_job(BacklogScoring(store, training_store), file_stream, options, sweep)


def _refits(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the silhouette score and the first scored rows of every refit."""
    reports = read_refit_reports(DeliveryStore(spark, options.training))
    return (
        reports
        if options.site is None
        else reports.filter(reports.site_id == options.site)
    )


def _trace(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the processing outcome of every message in a topic folder."""
    messages = FolderTopic(options.topic_folder, options.topic).read(spark)
    consumer = Consumer(DeliveryStore(spark, options.consumer), options.topic)
    return trace_messages(messages, consumer, DeliveryStore(spark, options.training))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export every saved model as a folder that Spark ML can load."""
    export_models(
        DeliveryStore(spark, options.training).read_history(MODELS), options.folder
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Import the K-Means models saved under a folder for use in scoring."""
    model_versions = read_spark_ml_models(spark, options.folder)
    upsert_models(DeliveryStore(spark, options.out), model_versions)


def _withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Remove devices from a result archive and refit the affected generations."""
    store = DeliveryStore(spark, options.archive)
    if options.load:
        archive_results(store, spark.read.parquet(options.load))
    withdraw_devices(store, options.devices)
    return read_archive(store)


def _range(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the predicted clusters of a generation's readings within the given ranges."""
    if options.result_files:
        result_files = _load_result_files(spark, options)
        return result_files.predictions_in_range(options.generation, options.ranges)
    stored_results = read_results(
        DeliveryStore(spark, options.training), [options.generation]
    )
    return predictions_within(stored_results, options.generation, options.ranges)


def _list(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """List all stored results of a generation, file by file."""
    if options.result_files:
        listing = _load_result_files(spark, options).listing(options.generation)
    else:
        listing = list_result_files(
            DeliveryStore(spark, options.training), [options.generation]
        )
    if not options.save:
        return listing.drop("stem")
    write_listing(listing, options.save, compressed=options.compress)
    return None


def _weather(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find devices with stored readings within the given temperature and humidity bounds."""
    if options.result_files:
        return _load_result_files(spark, options).weather(
            **_parse_weather_bounds(options)
        )
    return filter_by_weather(
        read_results(DeliveryStore(spark, options.training)),
        **_parse_weather_bounds(options),
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the full pipeline, from CSV ingestion to the weather query."""
    bounds = _parse_weather_bounds(options)
    lines = read_csv_lines(spark, options.csv)
    stored_results = run_all_stages(
        lines,
        options.out,
        _build_batch_rule(options),
        options.limits,
        _build_kmeans_params(options),
    )
    return filter_by_weather(stored_results, **bounds)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query on a folder of archived tables."""
    return get_builtin_queries()[options.name](spark, options.data)


def _run_job(
    job: StreamJob, stream: DataFrame, options: Namespace, sweep: Callable | None = None
) -> None:
    if not options.every:
        job.catch_up(stream)
        return
    query = job.start(stream, options.every)
    while not query.awaitTermination(SWEEP_INTERVAL_SECONDS):
        if sweep:
            sweep()


def _build_training(spark: SparkSession, options: Namespace) -> Training:
    store = DeliveryStore(spark, options.out, compressed=options.compress)
    return Training(store, options.limits, _build_kmeans_params(options))


def _build_topic(options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(
            options.kafka, options.topic, options.partitions, options.journal
        )
    return FolderTopic(options.topic_folder, options.topic)


def _read_batch_file_stream(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Callable | None]:
    """Return the file stream and an optional callback to run periodically for missed files."""
    if options.batches:
        external_folder = ForeignFolder(
            options.batches, DeliveryStore(spark, f"{options.out}/swept")
        )
        max_files = options.files_per_delivery
        return external_folder.watch(max_files), lambda: external_folder.sweep(
            max_files
        )
    if options.files_per_delivery and not filesystem.mounted_path(
        spark, options.consumer
    ):
        raise ValueError(
            "--files-per-delivery keeps the batch order only on a mounted file system"
        )
    folder = Consumer(DeliveryStore(spark, options.consumer)).batch_folder
    return watch_batch_folder(spark, folder, options.files_per_delivery), None


def _load_result_files(spark: SparkSession, options: Namespace) -> ResultFiles:
    lines = read_result_lines(spark, options.result_files)
    return ResultFiles(lines, new_temp_path(spark, "damaged-files"))


def _build_batch_rule(options: Namespace) -> BatchRule:
    return BatchRule(options.batch_size, options.batch_seconds)


def _build_kmeans_params(options: Namespace) -> KMeansParams:
    return KMeansParams(options.k, options.seed)


def _parse_weather_bounds(options: Namespace) -> dict[str, float]:
    """Return the supplied weather bounds, validating them up front to fail fast."""
    bounds = {
        key: vars(options)[key]
        for key in WEATHER_BOUNDS
        if vars(options)[key] is not None
    }
    parse_weather_ranges(bounds)
    return bounds


def _csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--csv", required=True, help="one CSV file, or site_id=<n>/*.csv below it"
    )


def _topic_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    group.add_argument("--topic-folder", help="a folder that stands in for a broker")
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument(
        "--partitions", type=int, default=1, help="those of the Kafka topic"
    )
    parser.add_argument(
        "--journal", metavar="FOLDER", help="remembers what was sent to Kafka"
    )


def _trained_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--training", required=True, help="the output folder of the train command"
    )


def _batching_options(parser: ArgumentParser) -> None:
    parser.add_argument("--batch-size", type=int, default=BatchRule.size)
    parser.add_argument("--batch-seconds", type=float, default=BatchRule.seconds)


def _batch_file_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--consumer", help="the output folder of the consume command")
    group.add_argument("--batches", help="any other folder of batch files")
    parser.add_argument("--files-per-delivery", type=int)


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limits", type=int, nargs=len(GENERATIONS), default=GENERATION_LIMITS
    )
    parser.add_argument("--k", type=int, default=KMeansParams.k)
    parser.add_argument("--seed", type=int, default=KMeansParams.seed)


def _compress_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--compress", action="store_true", help="write JSON lines as .json.gz"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", required=True, help="output and state; name it again to resume"
    )
    parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example "1 minute"'
    )


def _result_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--training", help="the output folder of the train command")
    group.add_argument("--result-files", help="any other folder of JSON-lines results")


def _weather_options(parser: ArgumentParser) -> None:
    for key in WEATHER_BOUNDS:
        parser.add_argument(f"--{key.replace('_', '-')}", type=float)


def _answer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole answer as JSON lines"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sitepulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("publish", _publish, _csv_options, _topic_options)
    consume_parser = add_command(
        "consume", _consume, _topic_options, _batching_options, _stream_options
    )
    consume_parser.add_argument(
        "--flush", action="store_true", help="input has ended: close open batches"
    )
    add_command(
        "train",
        _train,
        _batch_file_options,
        _training_options,
        _stream_options,
        _compress_option,
    )
    takeover_parser = add_command(
        "take-over", _take_over, _training_options, _compress_option
    )
    takeover_parser.add_argument(
        "--result-files", required=True, help="the earlier run's JSON-lines results"
    )
    takeover_parser.add_argument(
        "--out", required=True, help="the folder to give to train --out"
    )
    score_parser = add_command(
        "score", _score, _batch_file_options, _trained_option, _stream_options
    )
    score_parser.add_argument(
        "--as-of-landing", action="store_true", help="use the model of that time"
    )
    add_command("refits", _refits, _trained_option, _answer_options).add_argument(
        "--site", type=int
    )
    trace_parser = add_command("trace", _trace, _trained_option, _answer_options)
    trace_parser.add_argument("--topic-folder", required=True)
    trace_parser.add_argument("--topic", default=TOPIC)
    trace_parser.add_argument(
        "--consumer", required=True, help="the output folder of the consume command"
    )
    add_command("export-models", _export, _trained_option).add_argument("folder")
    import_parser = add_command("import-models", _import)
    import_parser.add_argument("folder")
    import_parser.add_argument(
        "--out", required=True, help="a folder to give to score --training"
    )
    withdraw_parser = add_command("withdraw", _withdraw, _answer_options)
    withdraw_parser.add_argument("devices", nargs="+")
    withdraw_parser.add_argument(
        "--archive", required=True, help="the folder of the archive"
    )
    withdraw_parser.add_argument(
        "--load", metavar="TABLE", help="scored readings to put into it first"
    )
    range_parser = add_command("range", _range, _result_options, _answer_options)
    range_parser.add_argument("generation", choices=GENERATIONS)
    range_parser.add_argument(
        "ranges", type=json.loads, help='such as {"temp": {"min": 20, "max": 25}}'
    )
    list_parser = add_command("list", _list, _result_options, _answer_options)
    list_parser.add_argument("generation", choices=GENERATIONS)
    _compress_option(list_parser)
    add_command("weather", _weather, _result_options, _weather_options, _answer_options)
    run_option_groups = (
        _csv_options,
        _batching_options,
        _training_options,
        _weather_options,
        _answer_options,
    )
    add_command("run", _run, *run_option_groups).add_argument(
        "--out", required=True, help="folder for all stages"
    )
    query_parser = add_command("query", _query, _answer_options)
    query_parser.add_argument("name", choices=sorted(get_builtin_queries()))
    query_parser.add_argument(
        "--data", required=True, help="folder of archived Parquet tables"
    )
    return parser
