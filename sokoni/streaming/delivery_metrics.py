"""Near-real-time delivery metrics with Structured Streaming.

Delivery rows arrive as files in a landing folder, in any order and any
batch split.  The stream stages them like the batch model, keeps one
aggregate row per UTC date of arrival in Spark's state store, and after
every micro-batch replaces the output table with the current per-date
figures.  Rows for any past date still update that date: the state is one
small row per calendar day, so no watermark has to drop late data.  The
checkpoint records which files and state each batch consumed, so a
restart resumes where it stopped, counting each row exactly once; the
output replacement is idempotent, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokoni.operators.intermediate import int_delivery_times
from sokoni.operators.metrics import COMPLETED_DELIVERY
from sokoni.operators.staging import stg_deliveries
from sokoni.schemas import RAW_SCHEMAS
from sokoni.sources.published import read_table, replace_table


def delivery_metrics_stream(deliveries: DataFrame) -> DataFrame:
    """Per-date delivered count, on-time count, on-time rate and mean
    minutes over a streaming (or batch) DataFrame of raw deliveries."""
    timed = int_delivery_times(stg_deliveries(deliveries))
    done = timed.filter(F.col("delivery_status").isin(*COMPLETED_DELIVERY))
    agg = done.groupBy(F.to_date("delivered_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("deliveries_delivered"),
        F.count_if(F.col("on_time_flag")).alias("deliveries_on_time"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("avg_delivery_minutes"),
    )
    return agg.select(
        "metric_date", "deliveries_delivered", "deliveries_on_time",
        F.try_divide(F.col("deliveries_on_time").cast("double"),
                     F.col("deliveries_delivered").cast("double")).alias("on_time_delivery_rate"),
        "avg_delivery_minutes",
    )


def start_delivery_metrics(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = False,
                           processing_time: str | None = "1 minute") -> StreamingQuery:
    """Start the stream from Parquet files in ``landing`` into the table at
    ``output``, checkpointing to ``checkpoint``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["deliveries"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    metrics = delivery_metrics_stream(reader.parquet(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output)

    writer = (metrics.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("delivery_metrics"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_delivery_metrics_until_caught_up(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``landing`` in micro-batches, then stop and
    return the output table."""
    query = start_delivery_metrics(spark, landing, output, checkpoint, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(spark, output)
