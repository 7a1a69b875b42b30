"""Kafka topics: consumer settings, Spark Kafka source and sink options, and
the same record operations over an archived log in the Kafka record shape
(``topic, partition, offset, timestamp, timestampType, key, value``).

With a broker, :func:`stream_topics` reads through Spark's Kafka source.  An
archived log (a table of past records) goes through the same transforms, so
every job runs on either.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import broadcast_if_small

OFFSET_RESETS = ("earliest", "latest", "none")

# The numbers that Spark's Kafka source takes for the two ends of a partition.
EARLIEST, LATEST = -2, -1
DEFAULT_PROPERTIES = os.path.join(os.path.dirname(__file__), "consumer.properties")


def read_properties(path: str) -> dict[str, str]:
    """Parse a Java properties file (``key=value`` or ``key: value``; ``#``/``!`` comments)."""
    props: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for raw in fh:
            line = raw.strip()
            if not line or line[0] in "#!":
                continue
            for sep in ("=", ":"):
                if sep in line:
                    k, v = line.split(sep, 1)
                    props[k.strip()] = v.strip()
                    break
            else:
                props[line] = ""
    return props


@dataclass(frozen=True)
class ConsumerSettings:
    """Validated consumer settings: brokers, offset reset and extra client settings."""

    bootstrap_servers: str
    offset_reset: str = "earliest"
    group_id: str | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def from_properties(props: Mapping[str, str]) -> "ConsumerSettings":
        servers = props.get("bootstrap.servers", "").strip()
        if not servers:
            raise ValueError("consumer settings name no brokers (bootstrap.servers)")
        reset = props.get("auto.offset.reset", "latest").strip()
        if reset not in OFFSET_RESETS:
            raise ValueError(f"unknown auto.offset.reset value {reset!r}; use one of {OFFSET_RESETS}")
        skip = {"bootstrap.servers", "auto.offset.reset", "group.id", "key.deserializer", "value.deserializer"}
        extra = {k: v for k, v in props.items() if k not in skip}
        return ConsumerSettings(servers, reset, props.get("group.id"), extra)

    @staticmethod
    def from_file(path: str = DEFAULT_PROPERTIES) -> "ConsumerSettings":
        return ConsumerSettings.from_properties(read_properties(path))

    def source_options(
        self,
        topics: Iterable[str] | None = None,
        pattern: str | None = None,
        start_offsets: Mapping[int, int] | None = None,
        topic: str | None = None,
        partitions: int | None = None,
    ) -> dict[str, str]:
        """Options for ``spark.readStream.format("kafka")``.

        Spark wants a start for every partition of a topic with start offsets, so
        ``partitions`` tells how many there are (default: up to the highest with a
        start); those without a start of their own follow the offset reset.
        """
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "failOnDataLoss": "true"}
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        opts.update({f"kafka.{k}": v for k, v in self.extra.items()})
        if pattern is not None:
            opts["subscribePattern"] = pattern
        elif topics is not None:
            opts["subscribe"] = ",".join(topics)
        if start_offsets:
            if topic is None:
                raise ValueError("start offsets need the topic they belong to")
            missing = set(range(max(partitions or 0, max(start_offsets) + 1))) - set(start_offsets)
            if missing and self.offset_reset == "none":
                raise ValueError(f"partitions {sorted(missing)} have neither a start offset nor an offset reset")
            starts = dict.fromkeys(missing, EARLIEST if self.offset_reset == "earliest" else LATEST) | dict(start_offsets)
            opts["startingOffsets"] = json.dumps({topic: {str(p): starts[p] for p in sorted(starts)}})
        elif self.offset_reset in ("earliest", "latest"):
            opts["startingOffsets"] = self.offset_reset
        return opts


def stream_topics(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Records from a broker through Spark's Kafka source (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for writing to a topic with ``format("kafka")``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def utf8(c: str | Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(x.cast("string"))


def select_topics(records: DataFrame, topics: Iterable[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records of the topics named in ``topics`` (exact) or whose whole name matches ``pattern``."""
    if pattern is not None:
        return records.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return records.where(F.col("topic").isin(list(topics or [])))


def require_partitions(records: DataFrame, topic: str, partitions: Iterable[int]) -> None:
    """Fail before starting when the topic or one of the partitions does not exist."""
    have = {r.partition for r in records.where(F.col("topic") == topic).select("partition").distinct().collect()}
    if not have:
        raise ValueError(f"topic {topic!r} does not exist")
    missing = sorted(set(partitions) - have)
    if missing:
        raise ValueError(f"topic {topic!r} has no partitions {missing}")


def from_offsets(spark: SparkSession, records: DataFrame, topic: str, starts: Mapping[int, int]) -> DataFrame:
    """Records of ``topic`` at or after each partition's start offset (earliest when not given)."""
    start_df = spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()], "partition int, _start long")
    r = select_topics(records, [topic]).join(broadcast_if_small(start_df), "partition", "left")
    return r.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")
