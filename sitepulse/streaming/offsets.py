"""Offset tracking and deduplication of messages redelivered by the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.sources.deliveries import Delivery, Table
from sitepulse.streaming.merging import exclude_existing_keys
from sitepulse.workspace import checkpoint, lookup

MESSAGE_KEY = ("site_id", "msg_offset")
OFFSETS = Table("offsets", "site_id bigint, last_offset bigint", keys=("site_id",))
SEEN_OFFSETS = Table("seen", "site_id bigint, msg_offset bigint", read_back=True)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by site and offset, keeping the earliest received copy."""
    value_cols = messages.drop(*MESSAGE_KEY, "received_at").columns
    earliest = F.min(F.struct("received_at", *value_cols)).alias("first")
    return messages.groupBy(*MESSAGE_KEY).agg(earliest).select(*MESSAGE_KEY, "first.*")


def consume_unseen_messages(messages: DataFrame, delivery: Delivery) -> DataFrame:
    """Return the first copy of each unseen message and record its offset as seen.

    Offsets may arrive in any order.
    """
    deduplicated = deduplicate_messages(messages)
    unseen = checkpoint(
        exclude_existing_keys(
            delivery.store, SEEN_OFFSETS, deduplicated, MESSAGE_KEY, "msg_offset"
        )
    )
    delivery.write(SEEN_OFFSETS, unseen)
    return unseen


def consume_after_last_offset(messages: DataFrame, delivery: Delivery) -> DataFrame:
    """Return the messages after each site's last committed offset, and advance that offset.

    Messages are neither shuffled nor deduplicated. Intended for jobs that require each site's
    offsets in order, so the only state is one high-water mark per site.
    """
    new_messages = checkpoint(messages)
    if delivery.store.last_number() >= 0:
        last_offsets = lookup(delivery.store.near(new_messages).read(OFFSETS))
        new_messages = new_messages.join(last_offsets, "site_id", "left")
        new_messages = new_messages.filter(
            "last_offset IS NULL OR msg_offset > last_offset"
        ).drop("last_offset")
    delivery.write(
        OFFSETS,
        new_messages.groupBy("site_id").agg(F.max("msg_offset").alias("last_offset")),
    )
    return new_messages
