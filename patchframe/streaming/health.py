"""Hourly health of the online classifier, kept current from its log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.sources.tables import stream_table
from patchframe.sources.writers import exists

LOG_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("logged_at", T.TimestampType()),
                           T.StructField("success", T.BooleanType()), T.StructField("request_time", T.DoubleType())])
HEALTH_SCHEMA = ("hour timestamp, requests bigint, failures bigint, failure_rate double, mean_request_time double, "
                 "max_request_time double")
SECONDS_PER_HOUR = 3600


def hourly_health(log: DataFrame) -> DataFrame:
    """Requests, failures and response times per UTC hour, batch or stream; a request logged twice counts once."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
    time = F.when(~F.isnan("request_time"), F.col("request_time"))
    return (log.dropDuplicates(["request_id"]).groupBy(hour.alias("hour"))
            .agg(F.count("*").alias("requests"), F.count_if(~F.col("success")).alias("failures"),
                 F.avg(time).alias("mean_request_time"), F.max(time).alias("max_request_time"))
            .select("hour", "requests", "failures", (F.col("failures") / F.col("requests")).alias("failure_rate"),
                    "mean_request_time", "max_request_time"))


def write_hours(hours: DataFrame, path: str) -> None:
    """Write the small hourly table as one file. It is gathered only after each partition is summed up by its own task."""
    hours.repartition(1).write.mode("overwrite").parquet(path)


def run_health_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Count every log file under ``source`` that the checkpoint has not seen; return the hourly table.

    No watermark drops late lines, so the state keeps one entry per request id
    and one per hour; long histories want Spark's RocksDB state store. Each
    micro-batch writes all hours (a small table) as the next ``version`` of the
    sink. A batch repeated after a stop overwrites its own version.
    """
    query = (hourly_health(stream_table(spark, source, LOG_SCHEMA)).writeStream.outputMode("complete")
             .foreachBatch(lambda hours, batch: write_hours(hours, f"{sink}/version={batch}"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(spark, sink):
        return spark.createDataFrame([], HEALTH_SCHEMA)
    versions = spark.read.schema(HEALTH_SCHEMA + ", version bigint").parquet(sink)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")
