"""Select the download and load action for each daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, last, struct, when

from askmart.functions.dates import utc_date
from askmart.sources.archives import judge_downloads


def select_daily_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest valid download and its ``action`` per dataset and UTC download date.

    A download with no rows is invalid, because loading it would empty the star schema. The action
    is ``keep_previous`` if no download is valid, ``skip_unchanged`` if its rows match the previous
    selection, and ``load`` otherwise. Rows are compared by digest to avoid shuffling them.
    """
    is_valid = (col("verdict") == "ok") & (col("n_rows") > 0)
    digest = col("rows_digest").alias("body")
    candidate = struct("fetched_at", "download_id", "n_rows", digest)
    daily_downloads = (
        judge_downloads(downloads)
        .select("dataset", "fetched_at", when(is_valid, candidate).alias("candidate"))
        .groupBy("dataset", utc_date("fetched_at").alias("run_date"))
        .agg(
            count("*").alias("n_downloads"),
            count_if(isnull("candidate")).alias("n_rejected"),
            F.max("candidate").alias("chosen"),
        )
    )
    # Window partitions are small: one row per calendar day for each dataset.
    prior_days = Window.partitionBy("dataset").orderBy("run_date")
    prior_days = prior_days.rowsBetween(Window.unboundedPreceding, -1)
    action = (
        when(isnull("chosen"), "keep_previous")
        .when(
            col("chosen.body") == last("chosen.body", True).over(prior_days),
            "skip_unchanged",
        )
        .otherwise("load")
    )
    selection_columns = ["chosen.download_id", "chosen.n_rows", action.alias("action")]
    return daily_downloads.select(
        "dataset", "run_date", "n_downloads", "n_rejected", *selection_columns
    )
