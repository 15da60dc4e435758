"""Schemas of the landing-zone tables and of the records the jobs produce.

Readers always take one of these explicit schemas; nothing is inferred from data, so a stream
and a batch read of the same table see the same columns and types.
"""

from pyspark.sql import types as T

# One row per message of a topic partition, in the column layout of Spark's Kafka source.
TOPIC_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Offsets of each topic partition taken once when jobs start.
PARTITION_OFFSETS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("earliest_offset", T.LongType()),
        T.StructField("latest_offset", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
    ]
)

# Consumer-group commits: next_offset is the next offset the group will read.
COMMITTED_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# The ad-event record: epoch milliseconds, a non-unique id, a type and a string map.
AD_EVENT = T.StructType(
    [
        T.StructField("eventTime", T.LongType()),
        T.StructField("eventId", T.LongType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("eventInfo", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Ad-event records as landed by the event sources.
AD_EVENTS = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("event", AD_EVENT),
    ]
)

# A binary-file listing: what spark.read.format("binaryFile") returns for a folder.
FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Lines received on the live line stream, in line_seq order.
LINE_ARRIVALS = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("conn_id", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Writes sent to the key-value sink; seq orders writes and is unique per write.
KV_UPDATES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Messages to publish: the writable columns of Spark's Kafka sink.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Word counts: one row per distinct token.
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])

TABLE_SCHEMAS = {
    "topic_log": TOPIC_LOG,
    "partition_offsets": PARTITION_OFFSETS,
    "committed_offsets": COMMITTED_OFFSETS,
    "ad_events": AD_EVENTS,
    "landed_files": FILE_LISTING,
    "line_arrivals": LINE_ARRIVALS,
    "kv_updates": KV_UPDATES,
}
