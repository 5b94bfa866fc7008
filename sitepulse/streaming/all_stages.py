"""End-to-end pipeline: publish CSV lines, batch messages, train generations and store results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitepulse.operators.batching import BatchRule
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.schema import GENERATION_LIMITS
from sitepulse.sources.batch_files import watch_batch_folder
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.sources.producer import publish_csv
from sitepulse.sources.result_store import read_results
from sitepulse.sources.topics import FolderTopic
from sitepulse.streaming.consumer import Consumer
from sitepulse.streaming.training import Training


def run_all_stages(
    lines: DataFrame,
    folder: str,
    rule: BatchRule = BatchRule(),
    limits: Sequence[int] = GENERATION_LIMITS,
    params: KMeansParams = KMeansParams(),
) -> DataFrame:
    """Run each stage on the previous stage's persisted output and return the stored results.

    Rerunning with the same ``folder`` processes only new files and new lines.
    """
    spark = lines.sparkSession
    topic = FolderTopic(f"{folder}/topics")
    consumer = Consumer(DeliveryStore(spark, f"{folder}/batches"), topic.name, rule)
    training = Training(DeliveryStore(spark, f"{folder}/training"), limits, params)

    publish_csv(lines, topic)
    consumer.catch_up(topic.subscribe(spark)).flush()
    training.catch_up(watch_batch_folder(spark, consumer.batch_folder))
    return read_results(training.store)
