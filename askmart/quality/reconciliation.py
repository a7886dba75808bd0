"""Source-to-target reconciliation and referential integrity checks for a stored star schema.

Matching row counts don't prove that values are correct or that foreign keys resolve. These checks
assume nothing about the target: rows may be missing, duplicated or modified, and keys null or ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
)

from askmart.functions.hashing import fingerprint
from askmart.model.changes import diff_row_counts
from askmart.model.star import Star, dim_date, fact_question, fingerprinted
from askmart.operators.joins import join_dimension
from askmart.operators.rows import unpivot_columns, union_all
from askmart.schemas import (
    DIM_DATE,
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    QUESTION,
    STAR_TABLES,
)
from askmart.session import map_concurrently, create_small_dataframe
from askmart.storage.workspace import materialize

# Each entry is (referencing table, foreign key column, referenced table, nullable).
FOREIGN_KEYS = (
    (FACT_QUESTION, "creation_date", DIM_DATE, False),
    (FACT_QUESTION, "closed_date", DIM_DATE, True),
    (FACT_QUESTION, "deletion_date", DIM_DATE, True),
    (FACT_QUESTION_TAG, "tag_id", DIM_TAG, False),
    (FACT_QUESTION_TAG, "question_id", FACT_QUESTION, False),
)
_PRIMARY_KEYS = {DIM_DATE: "date", DIM_TAG: "tag_id", FACT_QUESTION: "id"}

_CHECKSUM_BUCKETS = 4096


def reconcile_star(star: Star, questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Reconcile each star schema table against the source extract, including derived columns.

    Fingerprints and tag surrogate key values are not compared. A tag or bridge row counts as a
    mismatch if its key is null, unknown, or shared by different tags.
    """
    valid_key_flag = lit(True).alias("has_sound_key")
    expected = Star(
        dim_date(questions),
        tag_rows.select("tag", valid_key_flag).distinct(),
        fact_question(fingerprinted(questions, QUESTION)).drop("hash_key"),
        tag_rows.select(col("id").alias("question_id"), "tag", valid_key_flag),
    )
    tag_keys = (
        star.dim_tag.where(isnotnull("tag_id")).select("tag_id", "tag").distinct()
    )
    tag_keys = tag_keys.groupBy("tag_id").agg(
        F.max("tag").alias("tag"), count("*").alias("n_tags")
    )
    tag_keys = materialize(
        tag_keys.where("n_tags = 1").select("tag_id", "tag", valid_key_flag)
    )
    actual = star._replace(
        dim_tag=join_dimension(star.dim_tag, tag_keys.drop("tag"), "tag_id"),
        fact_question_tag=join_dimension(star.fact_question_tag, tag_keys, "tag_id"),
    )
    comparisons = zip(STAR_TABLES, expected, actual)
    return union_all(
        map_concurrently(lambda comparison: reconcile(*comparison), comparisons)
    )


def reconcile(table_name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return a one-row summary of missing and unexpected rows in ``actual`` versus ``expected``.

    A row with a wrong value counts as both. Rows are first aggregated into a fixed number of
    checksum buckets, and only rows in mismatched buckets are shuffled and compared.
    """
    hash_key = fingerprint(expected.columns)
    bucket = pmod(hash_key, lit(_CHECKSUM_BUCKETS))
    signed_hashes = union_all(
        df.select(bucket, lit(sign), shiftright(hash_key, 32)).toDF(
            "bucket", "sign", "term"
        )
        for df, sign in ((expected, 1), (actual, -1))
    )
    checksums = signed_hashes.groupBy("bucket").agg(
        expr("count_if(sign = 1) AS n_expected"),
        # try_sum returns null on overflow, which also flags the bucket for exact comparison.
        expr("sum(sign) != 0 OR NOT try_sum(sign * term) <=> 0 AS differs"),
    )
    n_expected, mismatched_buckets = checksums.selectExpr(
        "zeroifnull(sum(n_expected))", "collect_list(bucket) FILTER (WHERE differs)"
    ).first()
    bucket_filter = (
        f"_bucket IN ({', '.join(map(str, mismatched_buckets))})"
        if mismatched_buckets
        else "false"
    )
    candidate_dfs = [
        df.withColumn("_bucket", bucket).where(bucket_filter)
        for df in (expected, actual)
    ]
    totals = diff_row_counts(*candidate_dfs, expected.columns).agg(
        lit(table_name).alias("table_name"),
        lit(n_expected).cast("bigint").alias("n_expected"),
        expr("zeroifnull(sum(greatest(n_before - n_after, 0))) AS n_missing"),
        expr("zeroifnull(sum(greatest(n_after - n_before, 0))) AS n_unexpected"),
    )
    return totals.withColumn("passed", expr("n_missing + n_unexpected = 0"))


def count_dangling_references(star: Star) -> DataFrame:
    """Count total and dangling references for each foreign key in the star schema.

    A null in a required key counts as dangling. All foreign keys of a table share a single scan.
    """
    tables = star.tables()

    def unpivot_foreign_keys(table: str) -> DataFrame:
        keys = {
            name: _key_to_bigint(name, parent)
            for child, name, parent, _ in FOREIGN_KEYS
            if child == table
        }
        return tables[table].select(unpivot_columns(keys, "column_name", "key"))

    schema = "table_name string, column_name string, refers_to string, optional boolean"
    constraints = create_small_dataframe(
        star.dim_date.sparkSession, FOREIGN_KEYS, schema
    )
    references = union_all(
        map(unpivot_foreign_keys, (FACT_QUESTION, FACT_QUESTION_TAG))
    )
    references = (
        references.groupBy("column_name", "key")
        .count()
        .join(broadcast(constraints), "column_name")
    )
    primary_keys = union_all(
        tables[table]
        .select(lit(table), _key_to_bigint(column, table))
        .toDF("refers_to", "key")
        for table, column in _PRIMARY_KEYS.items()
    )
    dangling_count = when(isnull("is_known"), col("count"))
    totals = (
        references.where(isnotnull("key") | ~col("optional"))
        .join(
            primary_keys.distinct().withColumn("is_known", lit(True)),
            ["refers_to", "key"],
            "left",
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_references"),
            F.sum(dangling_count).alias("n_dangling"),
            count(dangling_count).alias("n_unknown_keys"),
        )
    )
    report = constraints.join(totals, "column_name", "left").fillna(0)
    return report.select(*constraints.columns[:3], *totals.columns[1:])


def _key_to_bigint(column: str, parent_table: str) -> Column:
    return (unix_date(column) if parent_table == DIM_DATE else col(column)).cast(
        "bigint"
    )
