"""The reports of :mod:`shelfwise.plans.reports` stated in SQL, over views named as the tables."""

from shelfwise.plans.catalogue_sql import REVENUE_ESTIMATES_DEDUPED

PRICE_DISCOUNT_SUMMARY = """
WITH ranked AS (
  SELECT currency, CAST(collection_date AS DATE) AS day, discount_percent, final, initial,
         row_number() OVER (PARTITION BY currency, CAST(collection_date AS DATE), app_id
                            ORDER BY discount_percent DESC, final, initial DESC) AS r
  FROM prices WHERE app_id IN (SELECT app_id FROM details WHERE type = 'game'))
SELECT currency, day, count(*) AS games,
       count(*) FILTER (WHERE discount_percent > 0) AS discounted_games,
       avg(discount_percent) FILTER (WHERE discount_percent > 0) AS avg_discount_percent,
       avg(final / 100.0) FILTER (WHERE discount_percent > 0) AS avg_final_price,
       avg((initial - final) / 100.0) FILTER (WHERE discount_percent > 0) AS avg_saving
FROM ranked WHERE r = 1 GROUP BY currency, day
"""

REVIEW_SCORE_MIX = """
WITH scored AS (
  SELECT app_id, review_score,
         row_number() OVER (PARTITION BY app_id ORDER BY total_reviews DESC NULLS LAST,
                            collection_date_utc DESC, review_score DESC) AS r
  FROM reviews WHERE review_score IS NOT NULL
    AND app_id IN (SELECT app_id FROM details WHERE type = 'game')),
labels AS (SELECT DISTINCT app_id, description AS genre FROM genres WHERE description <> ''),
bands AS (
  SELECT genre, review_score, count(*) AS games
  FROM labels JOIN scored USING (app_id) WHERE r = 1 GROUP BY genre, review_score)
SELECT *, games / sum(games) OVER (PARTITION BY genre) AS share FROM bands
"""


TAG_PAIR_REVENUE = f"""
WITH earning AS (SELECT app_id, revenue FROM ({REVENUE_ESTIMATES_DEDUPED}) WHERE revenue IS NOT NULL),
labels AS (SELECT DISTINCT app_id, tag_name FROM tags WHERE tag_name <> '')
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS games,
       median(revenue) AS median_revenue, max(revenue) AS max_revenue
FROM labels a JOIN labels b ON a.app_id = b.app_id AND a.tag_name < b.tag_name
JOIN earning e ON e.app_id = a.app_id GROUP BY ALL
"""


def _integrity(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(DISTINCT app_id) FROM {table}) AS app_count,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
         AS repeated_rows,
       (SELECT count(*) FROM (SELECT app_id FROM {table} WHERE app_id IS NOT NULL
                              GROUP BY app_id HAVING count(*) > 1)) AS multi_row_apps,
       (SELECT count(DISTINCT app_id) FROM {table} WHERE app_id NOT IN
          (SELECT app_id FROM apps WHERE app_id IS NOT NULL)) AS unlisted_apps,
       (SELECT count(DISTINCT app_id) FROM {table} WHERE app_id NOT IN
          (SELECT app_id FROM details WHERE app_id IS NOT NULL)) AS apps_without_details
"""


CATALOGUE_INTEGRITY = " UNION ALL ".join(_integrity(table) for table in (
    "apps", "details", "prices", "developers", "publishers", "categories", "genres", "dlc",
    "reviews", "tags", "achievements"))
