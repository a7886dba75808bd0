"""SQL versions of the two standard reports, using the data dictionary's column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from askmart.model.star import Star
from askmart.operators.rows import union_all
from askmart.session import create_small_dataframe

QUESTIONS_BY_MONTH = """
SELECT 'monthly' AS report, format_string('%04d-%02d', d.Year, d.Month) AS label,
       sum(n_questions) AS n_questions, sum(n_with_answer_count) AS n_with_answer_count
FROM (
    SELECT CreationDate, count(ID) AS n_questions, count(AnswerCount) AS n_with_answer_count
    FROM {factQuestion} GROUP BY CreationDate
) daily
JOIN {dimDate} d ON d.Date = daily.CreationDate
GROUP BY d.Year, d.Month
"""

# Pre-aggregate by tag key so that very common tags don't skew the dimension join.
QUESTIONS_BY_TAG = """
SELECT 'tags' AS report, label, sum(n_questions) AS n_questions
FROM (
    SELECT b.TagID, count(q.ID) AS n_questions
    FROM {factQuestionTag} b LEFT JOIN {factQuestion} q ON q.ID = b.QuestionID
    GROUP BY b.TagID
) JOIN (SELECT TagID, nullif(Tag, '') AS label FROM {dimTag}) USING (TagID)
GROUP BY label
"""


def dictionary_reports(star: Star) -> DataFrame:
    """Return the stored ``columns`` and the ``monthly`` and ``tags`` reports as labelled rows."""
    spark = star.dim_date.sparkSession
    tables = star.tables()
    labels = [
        ("columns", f"{name}.{column}")
        for name in tables
        for column in tables[name].columns
    ]
    reports = [
        spark.sql(query, **tables) for query in (QUESTIONS_BY_MONTH, QUESTIONS_BY_TAG)
    ]
    return union_all(
        [create_small_dataframe(spark, labels, "report string, label string"), *reports]
    )
