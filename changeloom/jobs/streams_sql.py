"""DuckDB reference queries for the expected final output of the streaming jobs."""

from changeloom.jobs.capture_sql import DATA_EVENTS
from changeloom.jobs.changelogs_sql import CHANGES, FINAL_PRODUCTS, VALUES

REPLAY_FROM_TIMESTAMP = f"""
SELECT seq, db_name, table_name, op, commit_ms FROM ({DATA_EVENTS})
WHERE op <> 'r' AND commit_ms >= 1742169600000
"""

STREAM_EVERY_CHANGE = f"""
SELECT seq, product_id, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS change_no,
       change_op, {VALUES}
FROM ({CHANGES})
"""

STREAM_AGGREGATE_SINK = f"""
SELECT category, count(*) AS product_count,
       sum(stock)::BIGINT AS total_stock, sum(weight) AS total_weight
FROM ({FINAL_PRODUCTS}) WHERE category IS NOT NULL GROUP BY category
"""
