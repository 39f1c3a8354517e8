"""Reference SQL for the jobs over landed responses (DuckDB dialect).

Stated independently of :mod:`shelfwise.plans.responses`; the tests compare both.
"""

# Per endpoint and UTC day: responses landed (copies once), answered below 400,
# failed, unanswered, and distinct apps.
RESPONSE_DAILY_HEALTH = """
WITH r AS (SELECT DISTINCT * FROM responses)
SELECT endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS responses,
       count(*) FILTER (WHERE status < 400) AS ok,
       count(*) FILTER (WHERE status >= 400) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS no_answer,
       count(DISTINCT app_id) AS apps
FROM r GROUP BY 1, 2
"""


def _truthy(path: str) -> str:
    """JSON truthiness of the value at ``path`` of ``body``: true, nonzero, non-empty."""
    t = f"json_type(body, '{path}')"
    v = f"json_extract_string(body, '{path}')"
    return (f"(CASE WHEN {t} = 'BOOLEAN' THEN {v} = 'true' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) <> 0 "
            f"WHEN {t} = 'VARCHAR' THEN length({v}) > 0 "
            f"WHEN {t} = 'ARRAY' THEN json_array_length(body, '{path}') > 0 "
            f"WHEN {t} = 'OBJECT' THEN {v} <> '{{}}' ELSE false END)")


# Usable JSON answers of one endpoint, each landed response once.
_JSON_ANSWERS = """
SELECT * FROM (SELECT DISTINCT * FROM responses)
WHERE endpoint = '{endpoint}' AND status < 400
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""

# Every players answer holding a response object: absent count 0, null kept.
PLAYER_POLLS = f"""
SELECT seq, app_id, fetched_at,
       CASE WHEN json_type(body, '$.response.player_count') IS NULL THEN 0
            WHEN json_type(body, '$.response.player_count') = 'NULL' THEN NULL
            ELSE TRY_CAST(TRY_CAST(json_extract_string(body, '$.response.player_count')
                                   AS DECIMAL(38, 6)) AS BIGINT) END AS player_count
FROM ({_JSON_ANSWERS.format(endpoint='players')})
WHERE json_type(body, '$.response') = 'OBJECT'
"""


def _summary_long(key: str) -> str:
    path = f"$.query_summary.{key}"
    return (f"CASE WHEN json_type(body, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract_string(body, '{path}') AS BIGINT) END AS {key}")


# Every successful reviews answer as a summary row; wrong types read as null.
REVIEW_SUMMARIES = f"""
SELECT seq, app_id, fetched_at,
       {_summary_long('num_reviews')},
       {_summary_long('review_score')},
       CASE WHEN json_type(body, '$.query_summary.review_score_desc') = 'VARCHAR'
            THEN json_extract_string(body, '$.query_summary.review_score_desc') END
         AS review_score_desc,
       {_summary_long('total_positive')},
       {_summary_long('total_negative')},
       {_summary_long('total_reviews')}
FROM ({_JSON_ANSWERS.format(endpoint='reviews')})
WHERE {_truthy('$.success')}
"""
