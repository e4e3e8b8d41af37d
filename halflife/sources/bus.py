"""The message bus: Kafka (or Event Hubs' Kafka endpoint) and a Parquet stand-in.

A bus record is identified by (topic, partition, offset). A redelivered copy
repeats an identity and is one record; a producer retry has a new offset and is
a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from halflife.config import CLICK_TOPIC
from halflife.sources.tables import stream_table

IDENTITY = ["topic", "partition", "offset"]

BUS_RECORD_SCHEMA = T.StructType(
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

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

KAFKA_PORT = 9093
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def bootstrap_from_connection_string(connection_string: str, port: int = KAFKA_PORT) -> str:
    """Bootstrap server of an Event Hubs style connection string.

    ``Endpoint=sb://bus.example/;SharedAccessKey=x`` gives ``bus.example:9093``.
    """
    first = connection_string.split(";", 1)[0].strip()
    host = first.split("=", 1)[1] if first.lower().startswith("endpoint=") else first
    if host.startswith("sb://"):
        host = host[len("sb://"):]
    host = host.rstrip("/")
    return f"{host}:{port}"


def _jaas_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


def kafka_options(
    topic: str = CLICK_TOPIC,
    connection_string: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "latest",
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source or sink.

    With a connection string the client connects over SASL_SSL with the PLAIN
    mechanism, the bootstrap host taken from the string plus port 9093, and the
    string itself as the password. Plain Kafka clusters pass bootstrap servers
    and any other ``kafka.*`` option through ``extra``.
    """
    if not connection_string and not bootstrap_servers:
        raise ValueError("give a connection string or bootstrap servers")
    opts: dict[str, str] = {
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if connection_string:
        opts["kafka.bootstrap.servers"] = bootstrap_servers or bootstrap_from_connection_string(connection_string)
        opts["kafka.security.protocol"] = "SASL_SSL"
        opts["kafka.sasl.mechanism"] = "PLAIN"
        opts["kafka.sasl.jaas.config"] = (
            f'{PLAIN_LOGIN_MODULE} required username="$ConnectionString" '
            f'password="{_jaas_escape(connection_string)}";'
        )
    else:
        opts["kafka.bootstrap.servers"] = bootstrap_servers
    opts.update(extra or {})
    return opts


def sink_options(options: dict[str, str], topic: str, compression: str = "gzip") -> dict[str, str]:
    """Kafka sink options from source options: one target topic, compressed records."""
    out = {k: v for k, v in options.items() if k.startswith("kafka.")}
    out["topic"] = topic
    out["kafka.compression.type"] = compression
    return out


def read_bus_records(spark: SparkSession, source: str | dict[str, str]) -> DataFrame:
    """The topic as a batch from the earliest offset, one row per record identity.

    ``source`` is either Kafka options (see ``kafka_options``) or the path of a
    Parquet table of bus records standing in for the topic. Nothing is parsed or
    filtered; redelivered copies of an identity collapse to one row.
    """
    if isinstance(source, dict):
        opts = dict(source)
        opts["startingOffsets"] = "earliest"
        opts.pop("endingOffsets", None)
        df = spark.read.format("kafka").options(**opts).load()
        df = df.select(*RECORD_COLUMNS)
    else:
        df = spark.read.parquet(source).select(*RECORD_COLUMNS)
    return df.dropDuplicates(IDENTITY)


def stream_bus_records(
    spark: SparkSession,
    source: str | dict[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream. Kafka starts where the options say (latest by default)."""
    if isinstance(source, dict):
        return spark.readStream.format("kafka").options(**source).load().select(*RECORD_COLUMNS)
    return stream_table(spark, source, BUS_RECORD_SCHEMA, max_files_per_trigger).select(*RECORD_COLUMNS)
