"""Standard reports and ad hoc SQL over the star schema.

Reports take the star schema tables as input, so they work the same on a lake, a warehouse or a
freshly built model. Facts are pre-aggregated by key before joining to dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from askmart.model.star import Star
from askmart.operators.joins import skew_join, join_dimension
from askmart.operators.rows import unpivot_columns
from askmart.schemas import DATE_ROLES

# Questions are counted separately from their tag rows, so only one distinct count is needed.
TAGGING_BY_WEEKDAY = """
WITH dated AS (
    SELECT q.id, d.year, d.weekday, q.status
    FROM factQuestion q JOIN dimDate d ON d.date = q.creation_date
), asked AS (
    SELECT year, weekday, status, count(*) AS n_questions FROM dated GROUP BY ALL
), used AS (
    SELECT year, weekday, status, b.tag_id, count(*) AS n_rows
    FROM dated JOIN factQuestionTag b ON b.question_id = dated.id
    GROUP BY ALL
), tagged AS (
    SELECT year, weekday, status, sum(n_rows) AS n_tag_rows, count(t.tag) AS n_tags
    FROM used JOIN dimTag t USING (tag_id)
    GROUP BY ALL
)
SELECT year, weekday, status, n_questions,
       coalesce(n_tag_rows, 0) AS n_tag_rows, coalesce(n_tags, 0) AS n_tags
FROM asked LEFT JOIN tagged USING (year, weekday, status)
"""


def monthly_activity(
    fact_question: DataFrame, dim_date: DataFrame, role: str = "created"
) -> DataFrame:
    """Return monthly totals of questions, non-null answer counts and answers for a date role."""
    daily_counts = fact_question.groupBy(col(DATE_ROLES[role]).alias("date")).agg(
        count("*").alias("n_questions"),
        count("answer_count").alias("n_with_answer_count"),
        F.sum("answer_count").alias("n_answers"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in daily_counts.columns[1:]]
    return (
        daily_counts.join(dim_date, "date", "left")
        .groupBy("year", "month")
        .agg(*sum_exprs)
    )


def activity_by_date_role(fact_question: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count questions and active days by date role and month. Null dates get a null month."""
    dates = unpivot_columns(
        {role: col(name) for role, name in DATE_ROLES.items()}, "date_role", "date"
    )
    daily_counts = fact_question.select(dates).groupBy("date_role", "date").count()
    return (
        daily_counts.join(dim_date, "date", "left")
        .groupBy("date_role", "year", "month")
        .agg(F.sum("count").alias("n_questions"), count("date").alias("n_days"))
    )


def questions_per_tag(star: Star) -> DataFrame:
    """Count each tag's bridge rows that match a question. Tags with only orphan rows get 0."""
    question_ids = star.fact_question.select("id", col("id").alias("question_id"))
    counts = (
        skew_join(star.fact_question_tag, question_ids, "question_id", "left")
        .groupBy("tag_id")
        .agg(count("id").alias("n_questions"))
    )
    return counts.join(star.dim_tag, "tag_id", "left").select("tag", "n_questions")


def tag_rows_with_questions(star: Star) -> DataFrame:
    """Enrich every bridge row with its tag, question and weekday, keeping orphan rows."""
    dates = star.dim_date.select(col("date").alias("creation_date"), "weekday")
    # The date dimension is small enough to broadcast: at most one row per calendar day.
    questions = star.fact_question.join(broadcast(dates), "creation_date", "left")
    questions = questions.selectExpr(
        "id AS question_id", "creation_date", "weekday", "score", "status"
    )
    joined = skew_join(star.fact_question_tag, questions, "question_id", "left")
    return join_dimension(joined, star.dim_tag, "tag_id").select(
        "question_id", "tag_id", "tag", "creation_date", "weekday", "score", "status"
    )


def register_views(star: Star, camel_case: bool = False) -> None:
    """Register the four star schema tables as temporary views.

    With ``camel_case``, columns are renamed in the style of the source headers: ``AnswerCount``,
    ``QuestionId``, ``TagId`` and so on. ``hash_key`` is not renamed.
    """
    for name, table in star.tables().items():
        if camel_case:
            to_rename = [column for column in table.columns if column != "hash_key"]
            table = table.withColumnsRenamed(
                {c: c.title().replace("_", "") for c in to_rename}
            )
        table.createOrReplaceTempView(name)


def run_sql(star: Star, statement: str, camel_case: bool = False) -> DataFrame:
    """Run a Spark SQL statement against dimDate, dimTag, factQuestion and factQuestionTag."""
    register_views(star, camel_case)
    return star.dim_date.sparkSession.sql(statement)
