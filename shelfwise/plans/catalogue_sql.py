"""Reference SQL for the catalogue jobs, written independently of the DataFrame code.

Each constant states in plain SQL (DuckDB dialect, tables as views by name)
what one job of :mod:`shelfwise.plans.catalogue` returns. The tests run both
and compare the rows; the SQL is a specification, not an execution path.
"""

# Revenue rows: every review row of a game row (details not deduplicated) and
# each price row of the app, or none. Bands are 15, 30 and 45 units per review.
REVENUE_ESTIMATES = """
SELECT r.app_id, r.name, r.total_reviews,
       r.total_reviews * 15 AS units_sold_lowerbound,
       r.total_reviews * 30 AS units_sold,
       r.total_reviews * 45 AS units_sold_upperbound,
       CAST(p.initial AS DOUBLE) / 100.0 AS initial_price,
       CAST(r.total_reviews * 15 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue_lowerbound,
       CAST(r.total_reviews * 30 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue,
       CAST(r.total_reviews * 45 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue_upperbound
FROM reviews r
JOIN details d ON d.app_id = r.app_id AND d.type = 'game'
LEFT JOIN prices p ON p.app_id = r.app_id
"""

# One estimate per game: the largest review total (nulls last, then latest
# collection) and the latest price (then the smallest).
REVENUE_ESTIMATES_DEDUPED = """
WITH games AS (SELECT DISTINCT app_id FROM details WHERE type = 'game'),
best_reviews AS (
  SELECT app_id, total_reviews FROM (
    SELECT app_id, total_reviews,
           row_number() OVER (PARTITION BY app_id
                              ORDER BY total_reviews DESC NULLS LAST,
                                       collection_date_utc DESC) AS rn
    FROM reviews) WHERE rn = 1),
latest_price AS (
  SELECT app_id, initial FROM (
    SELECT app_id, initial,
           row_number() OVER (PARTITION BY app_id
                              ORDER BY collection_date DESC, initial ASC) AS rn
    FROM prices) WHERE rn = 1)
SELECT g.app_id, r.total_reviews,
       r.total_reviews * 15 AS units_sold_lowerbound,
       r.total_reviews * 30 AS units_sold,
       r.total_reviews * 45 AS units_sold_upperbound,
       CAST(p.initial AS DOUBLE) / 100.0 AS initial_price,
       CAST(r.total_reviews * 15 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue_lowerbound,
       CAST(r.total_reviews * 30 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue,
       CAST(r.total_reviews * 45 AS DOUBLE) * (CAST(p.initial AS DOUBLE) / 100.0) AS revenue_upperbound
FROM games g
JOIN best_reviews r ON r.app_id = g.app_id
LEFT JOIN latest_price p ON p.app_id = g.app_id
"""

# Per app the revenue row with the largest revenue (nulls last), then the
# largest price, then the most units; shared by the three roll-ups below.
_ONE_REVENUE_ROW_PER_APP = """
WITH rev AS ({revenue}),
one AS (
  SELECT app_id, units_sold, revenue FROM (
    SELECT app_id, units_sold, revenue,
           row_number() OVER (PARTITION BY app_id
                              ORDER BY revenue DESC NULLS LAST,
                                       initial_price DESC NULLS LAST,
                                       units_sold DESC NULLS LAST) AS rn
    FROM rev) WHERE rn = 1)
"""


def _revenue_by(table: str, column: str, out: str) -> str:
    return _ONE_REVENUE_ROW_PER_APP.format(revenue=REVENUE_ESTIMATES) + f"""
, labels AS (SELECT DISTINCT app_id, {column} AS {out} FROM {table}
             WHERE {column} IS NOT NULL AND {column} <> '')
SELECT l.{out}, count(*) AS games,
       CAST(sum(o.units_sold) AS BIGINT) AS units_sold,
       sum(o.revenue) AS revenue
FROM one o JOIN labels l ON l.app_id = o.app_id
GROUP BY l.{out}
"""


REVENUE_BY_DEVELOPER = _revenue_by("developers", "developers", "developers")
REVENUE_BY_PUBLISHER = _revenue_by("publishers", "publishers", "publishers")
REVENUE_BY_GENRE = _revenue_by("genres", "description", "genre")

TOP_GAMES_BY_REVENUE = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, units_sold DESC, app_id ASC) AS INTEGER)
           AS rank,
         app_id, units_sold, initial_price, revenue
  FROM ({REVENUE_ESTIMATES_DEDUPED}) WHERE revenue IS NOT NULL)
WHERE rank <= 100
"""


def _pairs(left: str, lcol: str, right: str, rcol: str, a: str, b: str,
           ordered: bool = True) -> str:
    first = f"least(l.{lcol}, r.{rcol})" if ordered else f"l.{lcol}"
    second = f"greatest(l.{lcol}, r.{rcol})" if ordered else f"r.{rcol}"
    return f"""
SELECT {first} AS {a}, {second} AS {b}, count(*) AS pair_count
FROM {left} l JOIN {right} r ON l.app_id = r.app_id
WHERE l.{lcol} IS NOT NULL AND l.{lcol} <> '' AND r.{rcol} IS NOT NULL AND r.{rcol} <> ''
GROUP BY 1, 2
"""


DEV_PUB_PAIRS = _pairs("developers", "developers", "publishers", "publishers",
                       "developers", "publishers")
DEV_PUB_PAIRS_DIRECTED = _pairs("developers", "developers", "publishers", "publishers",
                                "developer", "publisher", ordered=False)
CAT_GENRE_PAIRS = _pairs("categories", "description", "genres", "description",
                         "categories_description", "genres_description")
PAIR_COUNTS_GENERIC = _pairs("tags", "tag_name", "genres", "description", "label_a", "label_b")

FIRST_GAME_DETAILS = """
SELECT app_id, name, type, is_free, controller_support, collection_date FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY collection_date) AS rn
  FROM details WHERE type = 'game') WHERE rn = 1
"""

DLC_COUNTS = "SELECT app_id, count(*) AS dlc_count FROM dlc GROUP BY app_id"

ACHIEVEMENT_COUNTS = ("SELECT app_id, count(*) AS achievements_count FROM achievements "
                      "GROUP BY app_id")

MAX_REVIEW_TOTALS = """
SELECT app_id, max(total_reviews) AS total_reviews, count(*) AS review_rows
FROM reviews GROUP BY app_id
"""

_LABEL_ROWS = """
SELECT 'genres' AS source, app_id, description AS label FROM genres
UNION ALL SELECT 'tags', app_id, tag_name FROM tags
UNION ALL SELECT 'categories', app_id, description FROM categories
"""

LABEL_FREQUENCIES = f"""
SELECT source, label, row_count,
       CAST(row_number() OVER (PARTITION BY source ORDER BY row_count DESC, label ASC) AS INTEGER)
         AS rank
FROM (SELECT source, label, count(*) AS row_count FROM ({_LABEL_ROWS})
      WHERE label IS NOT NULL AND label <> '' GROUP BY source, label)
"""

TOP_LABELS = f"""
SELECT * FROM ({LABEL_FREQUENCIES})
WHERE rank <= CASE source WHEN 'genres' THEN 10 WHEN 'tags' THEN 50 ELSE 25 END
"""

LABEL_APP_COUNTS = f"""
WITH games AS (SELECT DISTINCT app_id FROM details WHERE type = 'game'),
rows AS (SELECT DISTINCT source, label, app_id FROM ({_LABEL_ROWS})
         WHERE label IS NOT NULL AND label <> '')
SELECT source, label, count(*) AS apps,
       count(*) FILTER (WHERE app_id IN (SELECT app_id FROM games)) AS games
FROM rows GROUP BY source, label
"""


def _multi_hot(table: str, column: str, top_n: int) -> str:
    return f"""
WITH top AS (
  SELECT label FROM (
    SELECT {column} AS label, count(*) AS c FROM {table}
    WHERE {column} IS NOT NULL AND {column} <> '' GROUP BY 1)
  ORDER BY c DESC, label ASC LIMIT {top_n}),
b AS (SELECT app_id,
             CASE WHEN {column} IN (SELECT label FROM top) THEN {column} ELSE 'Other' END AS lvl
      FROM {table}),
levels AS (SELECT DISTINCT lvl FROM b WHERE lvl > (SELECT min(lvl) FROM b)),
apps AS (SELECT DISTINCT app_id FROM b)
SELECT a.app_id, l.lvl AS level,
       CAST(EXISTS (SELECT 1 FROM b WHERE b.app_id = a.app_id AND b.lvl = l.lvl) AS INTEGER)
         AS value
FROM apps a CROSS JOIN levels l
"""


MULTI_HOT_GENRES = _multi_hot("genres", "description", 10)
MULTI_HOT_TAGS = _multi_hot("tags", "tag_name", 50)
MULTI_HOT_CATEGORIES = _multi_hot("categories", "description", 25)

ONE_HOT_CONTROLLER = f"""
WITH g AS ({FIRST_GAME_DETAILS}),
levels AS (SELECT DISTINCT controller_support AS lvl FROM g
           WHERE controller_support IS NOT NULL
             AND controller_support > (SELECT min(controller_support) FROM g))
SELECT g.app_id, l.lvl AS level,
       CAST(coalesce(g.controller_support = l.lvl, false) AS INTEGER) AS value
FROM g CROSS JOIN levels l
"""

ONE_HOT_REVIEW_SCORE = """
WITH levels AS (SELECT DISTINCT review_score AS lvl FROM reviews
                WHERE review_score > (SELECT min(review_score) FROM reviews)),
apps AS (SELECT DISTINCT app_id FROM reviews)
SELECT a.app_id, CAST(l.lvl AS VARCHAR) AS level,
       CAST(EXISTS (SELECT 1 FROM reviews r WHERE r.app_id = a.app_id
                    AND r.review_score = l.lvl) AS INTEGER) AS value
FROM apps a CROSS JOIN levels l
"""

CATALOGUE_OVERVIEW = """
WITH t AS (
  SELECT app_id, type FROM (
    SELECT app_id, type,
           row_number() OVER (PARTITION BY app_id ORDER BY collection_date, type) AS rn
    FROM details) WHERE rn = 1)
SELECT type, count(*) AS apps,
       count(*) FILTER (WHERE app_id IN (SELECT app_id FROM reviews)) AS with_reviews,
       count(*) FILTER (WHERE app_id IN (SELECT app_id FROM prices)) AS with_prices,
       count(*) FILTER (WHERE app_id IN (SELECT app_id FROM tags)) AS with_tags,
       count(*) FILTER (WHERE app_id IN (SELECT app_id FROM achievements)) AS with_achievements
FROM t GROUP BY type
"""

REGISTRY_IDS = "SELECT DISTINCT app_id FROM apps WHERE app_id IS NOT NULL"

PENDING_APPS = """
SELECT DISTINCT app_id FROM apps
WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT app_id FROM details)
"""

INGEST_PROGRESS = """
WITH reg AS (SELECT DISTINCT app_id FROM apps WHERE app_id IS NOT NULL),
done AS (
  SELECT 'details' AS table_name, app_id FROM details
  UNION SELECT 'reviews', app_id FROM reviews
  UNION SELECT 'tags', app_id FROM tags
  UNION SELECT 'achievements', app_id FROM achievements),
names AS (SELECT * FROM (VALUES ('details'), ('reviews'), ('tags'), ('achievements')) v(table_name))
SELECT n.table_name,
       (SELECT count(*) FROM reg) AS total,
       (SELECT count(DISTINCT d.app_id) FROM done d WHERE d.table_name = n.table_name) AS processed,
       (SELECT count(*) FROM reg WHERE app_id NOT IN
          (SELECT d.app_id FROM done d WHERE d.table_name = n.table_name)) AS remaining
FROM names n
"""

CSV_ROUND_TRIP = "SELECT * FROM details"
