"""Store the question fact table as Parquet partitioned by ``year=/month=``, refreshed by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, zeroifnull

from askmart.functions.hashing import set_digest
from askmart.schemas import FACT_QUESTION, PUBLISHED_SCHEMAS
from askmart.session import map_concurrently, create_small_dataframe

MONTH_PARTITION_COLUMNS = ["year", "month"]


def write_month_partitions(
    fact: DataFrame, path: str, keep_other_months: bool = False
) -> None:
    """Write ``fact`` by UTC creation month, overwriting all partitions or only those it contains."""
    # Rebalance to avoid small files and to split months that are too large for one task.
    writer = (
        _with_month(fact)
        .hint("rebalance", *MONTH_PARTITION_COLUMNS)
        .write.partitionBy(*MONTH_PARTITION_COLUMNS)
    )
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_months else "static"
    )
    writer.parquet(path, mode="overwrite")


def read_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table. Filters on ``year`` and ``month`` enable partition pruning."""
    schema = f"{PUBLISHED_SCHEMAS[FACT_QUESTION]}, year int, month int"
    return spark.read.schema(schema).parquet(path)


def month_control_totals(stored_df: DataFrame) -> DataFrame:
    """Compute monthly control totals for detecting lost rows, nulls or precision."""
    return stored_df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        F.min("creation_datetime").alias("first_created"),
        F.max("creation_datetime").alias("last_created"),
        F.sum("score").alias("total_score"),
        count_if(isnull("owner_user_id")).alias("n_without_owner"),
        count_if(isnull("closed_date") & isnull("deletion_date")).alias("n_open"),
    )


def refresh_month_partitions(fact: DataFrame, path: str) -> DataFrame:
    """Overwrite only the partitions that differ from ``fact`` and report each month's outcome.

    Changes are detected from each month's row count and fingerprint digest, which avoids shuffling
    individual rows. A month with no remaining questions is overwritten with an empty partition.
    An interrupted refresh can be completed by rerunning it.
    """
    spark = fact.sparkSession
    before, after = map_concurrently(
        _month_digests, [read_month_partitions(spark, path), _with_month(fact)]
    )
    outcomes = {
        month: _classify_partition_change(before.get(month), after.get(month))
        for month in before | after
    }

    changed_months = [
        month
        for month, outcome in outcomes.items()
        if outcome in ("added", "rewritten")
    ]
    if changed_months:
        year_month = F.year("creation_date") * 100 + F.month("creation_date")
        month_filter = year_month.isin(
            [year * 100 + month for year, month in changed_months]
        )
        write_month_partitions(fact.where(month_filter), path, keep_other_months=True)
    for year, month in before.keys() - after.keys():
        fact.limit(0).write.parquet(
            f"{path}/year={year}/month={month}", mode="overwrite"
        )

    report = create_small_dataframe(
        spark,
        [
            (*month, outcome, before.get(month, (0,))[0])
            for month, outcome in outcomes.items()
        ],
        "year int, month int, outcome string, rows_before bigint",
    )
    control_totals = month_control_totals(read_month_partitions(spark, path))
    return report.join(control_totals, MONTH_PARTITION_COLUMNS, "left").select(
        *report.columns,
        zeroifnull("n_rows").alias("rows_after"),
        zeroifnull("total_score").alias("score_after"),
    )


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {"year": F.year("creation_date"), "month": F.month("creation_date")}
    )


def _month_digests(fact: DataFrame) -> dict[tuple[int, int], tuple]:
    """Return the row count and digest for each calendar month."""
    monthly_stats = (
        fact.groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(count("*"), set_digest("hash_key"))
        .collect()
    )
    return {
        (year, month): (n_rows, digest) for year, month, n_rows, digest in monthly_stats
    }


def _classify_partition_change(before: tuple | None, after: tuple | None) -> str:
    if before is None:
        return "added"
    if after is None:
        return "dropped"
    return "kept" if before == after else "rewritten"
