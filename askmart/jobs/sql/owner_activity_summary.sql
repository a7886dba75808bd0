WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
), interests AS (
    SELECT owner_user_id, count(*) AS n_tags, first(tag ORDER BY n DESC, tag) AS main_tag
    FROM (SELECT owner_user_id, tag, count(*) AS n FROM tagged GROUP BY ALL)
    GROUP BY owner_user_id
)
SELECT owner_user_id, count(*) AS n_questions, count(closed_date) AS n_closed,
       min(creation_date) AS first_asked, max(creation_date) AS last_asked,
       sum(score)::BIGINT AS total_score, coalesce(n_tags, 0) AS n_tags, main_tag
FROM questions LEFT JOIN interests USING (owner_user_id)
WHERE owner_user_id IS NOT NULL GROUP BY ALL
