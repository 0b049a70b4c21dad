"""Streaming jobs over a folder of landed tables, run until caught up.

Each job streams its input table from ``root``, writes under a fresh folder of
the session's shared folder, waits until all landed input is processed, and
returns the final table. A long-running deployment calls the ``start_*``
functions of the job modules with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import new_run_dir, table_root
from ..operators import index as IX
from ..sources.sinks import publish_table
from ..sources.tables import read_rollup_store, read_table
from . import catalog as CS
from . import events as ES
from . import recent_views as RV
from . import running_counts as RC
from . import visits as VS
from .sources import table_stream


def event_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed message once, as calendar-split event rows."""
    paths = ES.EventJobPaths.under(new_run_dir(spark, "event_job"))
    messages = table_stream(spark, root, "event_messages")
    ES.start_event_job(messages, paths, available_now=True, deltas=False).awaitTermination()
    return ES.archive_rows(spark, paths)


def event_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive landed messages and add their counts to the stored totals; return the totals."""
    paths = ES.EventJobPaths.under(new_run_dir(spark, "event_job"))
    ES.start_event_job(table_stream(spark, root, "event_messages"), paths, available_now=True).awaitTermination()
    return ES.compact_rollups(spark, paths, read_rollup_store(spark, root))


def event_running_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running six-grain counts kept as streaming state; return the last emitted totals."""
    paths = RC.RunningCountPaths.under(new_run_dir(spark, "running_counts"))
    RC.start_running_counts(table_stream(spark, root, "event_messages"), paths, available_now=True).awaitTermination()
    return RC.latest_counts(spark, paths)


def search_index_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the product update files into the catalog and postings; return the final postings."""
    paths = CS.CatalogStreamPaths.under(new_run_dir(spark, "catalog_stream"))
    CS.start_catalog_stream(table_stream(spark, root, "product_lines"), paths, available_now=True).awaitTermination()
    base = read_table(spark, root, "product")
    _, postings = CS.publish_current(spark, base, IX.build_postings(base), paths)
    return spark.read.parquet(postings)


def recent_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the product views into every shopper's list of recently viewed products; return the stored lists."""
    paths = RV.RecentViewPaths.under(new_run_dir(spark, "recent_views"))
    RV.start_recent_views(table_stream(spark, root, "event_messages"), paths, available_now=True).awaitTermination()
    found, _ = RV.merged_views(spark, paths)
    lists = RV.updated_lists(read_table(spark, root, "shoppers"), found)
    return spark.read.parquet(publish_table(lists, table_root(spark, "recent_views"), sort_by=["customer_id"]))


def shopper_visits_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the customers' actions into visits; return the stored visits."""
    paths = VS.VisitPaths.under(new_run_dir(spark, "visits"))
    VS.start_visits(table_stream(spark, root, "event_messages"), paths, available_now=True).awaitTermination()
    return spark.read.schema(VS.VISITS).parquet(VS.publish_visits(spark, paths))
