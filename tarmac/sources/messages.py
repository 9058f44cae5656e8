"""Message frames and their delivery: (key, value) rows to Kafka or to a folder of JSON files.

Frames are built by the plans (one JSON object per weather record, one text
table per weather page, CSV chunks per board). Delivery is at least once:
a failed task is retried and may send its messages again. A Kafka target
needs the spark-sql-kafka connector on the classpath; a folder target works
everywhere and is what the tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deliver(messages: DataFrame, target: str, topic: str | None = None, options: dict | None = None) -> None:
    """Send (key, value) messages.

    `target` is either 'kafka://host:port[,host:port]' (then `topic` is
    required) or a folder, to which the messages are appended as JSON lines.
    """
    frame = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if target.startswith("kafka://"):
        if not topic:
            raise ValueError("a Kafka target needs a topic")
        writer = frame.write.format("kafka").option("kafka.bootstrap.servers", target[len("kafka://"):])
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.option("topic", topic).save()
    else:
        frame.write.mode("append").json(target)


def read_delivered(spark, folder: str) -> DataFrame:
    """Messages delivered to a folder target."""
    return spark.read.schema("key string, value string").json(folder)
