"""Keep the bars table current while bar-feed rows arrive as a file stream.

Each micro-batch is reduced to its latest fetch per (vendor, symbol, date) and added to
the stored bars table, whose readers keep the newest fetch of each bar. Rows that land
weeks late, exact repeats, and a batch replayed after a restart all leave the table as if
every row had arrived once, in order. No streaming state or watermark is kept: the table
itself is the state, so late rows are never dropped, and a batch costs what its own rows
cost, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources import schemas
from tickwise.sources.bars import BAR_COLUMNS, add_bars, latest_fetch, read_bars


def merge_into_bars(rows: DataFrame, bars_path: str, batch: str) -> None:
    """Merge raw feed rows into the stored bars table at ``bars_path``, over tasks that do not grow with the batch."""
    add_bars(latest_fetch(rows, keep_fetch_id=True, table_rows=rows.count()), bars_path, batch)


def start_bar_merge(spark: SparkSession, feed_dir: str, bars_path: str, checkpoint_path: str,
                    name: str = "stream", files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream parquet feed files from ``feed_dir`` (oldest first) into the bars table.

    ``checkpoint_path`` records which files were merged, so a restarted stream picks
    up where it stopped; a batch cut short and replayed replaces itself. Streams with
    different checkpoints that feed one table need different names.
    """
    stream = (spark.readStream.schema(schemas.BAR_FEED)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(feed_dir))

    def merge(batch: DataFrame, number: int) -> None:
        merge_into_bars(batch, bars_path, f"{name}-{number}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The stored bars table in the clean-bars layout."""
    return read_bars(spark, bars_path).select(*BAR_COLUMNS)
