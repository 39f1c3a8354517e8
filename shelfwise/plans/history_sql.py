"""Jobs of :mod:`shelfwise.plans.history` stated in SQL, over views named as the tables."""

from shelfwise.plans.responses_sql import REVIEW_SUMMARIES

RECENT_SALES = f"""
WITH summaries AS ({REVIEW_SUMMARIES}),
earlier AS (
  SELECT app_id, collection_date_utc AS from_time, total_reviews AS before,
         row_number() OVER (PARTITION BY app_id
                            ORDER BY collection_date_utc DESC, total_reviews DESC) AS r
  FROM reviews WHERE total_reviews IS NOT NULL),
later AS (
  SELECT app_id, fetched_at AS to_time, total_reviews AS after,
         row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, seq DESC) AS r
  FROM summaries WHERE total_reviews IS NOT NULL),
grown AS (
  SELECT app_id, from_time, to_time, after - before AS new_reviews,
         greatest(after - before, 0) AS sold
  FROM earlier JOIN later USING (app_id)
  WHERE earlier.r = 1 AND later.r = 1 AND to_time > from_time
    AND app_id IN (SELECT app_id FROM details WHERE type = 'game'))
SELECT app_id, from_time, to_time, new_reviews, sold * 15 AS units_sold_lowerbound,
       sold * 30 AS units_sold, sold * 45 AS units_sold_upperbound,
       sold * 30 / ((epoch_us(to_time) - epoch_us(from_time)) / 86400e6) AS units_per_day
FROM grown
"""
