"""DuckDB reference queries for the expected output of the exact (non-approximate) sizing jobs."""

SNAPSHOT_CHUNK_RANGES = """
WITH chunks AS (
    SELECT chunk_no, min(product_id) AS low, count(*) AS row_count
    FROM (SELECT product_id, (row_number() OVER (ORDER BY product_id) - 1) // 200 AS chunk_no
          FROM products)
    GROUP BY chunk_no)
SELECT chunk_no, CASE WHEN chunk_no > 0 THEN low END AS start_id,
       lead(low) OVER (ORDER BY chunk_no) AS end_id, row_count
FROM chunks
"""

CLUSTER_BY_PARTITION = """
SELECT *, row_number() OVER (
    PARTITION BY partition_id ORDER BY product_id NULLS FIRST, seq) AS write_order
FROM (
    SELECT DISTINCT seq, product_id,
           coalesce(abs(coalesce(product_id, 0)::HUGEINT) % 8 + 8 * CASE
               WHEN logged_at < DATE '2025-03-10' THEN 0
               WHEN logged_at < DATE '2025-03-17' THEN 1
               WHEN logged_at < DATE '2025-03-24' THEN 2
               WHEN logged_at < DATE '2025-03-29' THEN 3 END, -1)::INTEGER AS partition_id
    FROM product_changes)
"""
