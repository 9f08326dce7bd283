"""DuckDB reference queries for the expected output of the bulk-load jobs."""

from changeloom.jobs.changelogs_sql import CHANGES, VALUES, products_after_changes_sql

_CHECKED = """
SELECT *, concat_ws(',',
    CASE WHEN product_id IS NULL THEN 'null_id' END,
    CASE WHEN product_name IS NULL THEN 'null_name' END,
    CASE WHEN length(product_name) > 255 THEN 'long_name' END,
    CASE WHEN length(description) > 512 THEN 'long_description' END,
    CASE WHEN NOT regexp_full_match(weight_text, '-?[0-9]{1,10}([.][0-9]{1,10})?')
         THEN 'bad_weight' END) AS reasons
FROM product_loads
"""

_GOOD = f"""
SELECT *, TRY_CAST(weight_text AS DECIMAL(20,10)) AS weight FROM ({_CHECKED}) WHERE reasons = ''
"""

LAST_GOOD_LINES = f"""
SELECT product_id, {VALUES}, line_no FROM ({_GOOD})
QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id)
"""

SPLIT_LOAD_REJECTS = f"""
SELECT line_no, load_id, product_id, weight_text, reasons FROM ({_CHECKED}) WHERE reasons <> ''
"""

BULK_LOAD_REPLACE = f"""
WITH loaded AS ({LAST_GOOD_LINES})
SELECT * FROM loaded UNION ALL SELECT *, NULL FROM products ANTI JOIN loaded USING (product_id)
"""

BULK_LOAD_INC = f"""
SELECT product_id, {VALUES}, line_no, count(*) OVER per_key - 1 AS dropped_rows
FROM ({_GOOD}) ANTI JOIN products USING (product_id)
WINDOW per_key AS (PARTITION BY product_id)
QUALIFY line_no = min(line_no) OVER per_key
"""

BULK_LOAD_IGNORE = f"""
SELECT * EXCLUDE (dropped_rows) FROM ({BULK_LOAD_INC}) UNION ALL SELECT *, NULL FROM products
"""

BULK_LOAD_INC_REPLACE = f"""
SELECT *, product_id IN (SELECT product_id FROM products) AS replaced FROM ({LAST_GOOD_LINES})
"""

BULK_LOAD_STOP_ON_DUP = f"""
SELECT * FROM (
    SELECT product_id, count(*) AS load_rows,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           product_id IN (SELECT product_id FROM products) AS in_target
    FROM ({_GOOD}) GROUP BY product_id)
WHERE load_rows > 1 OR in_target
"""

BULK_LOAD_ERROR_BUDGET = f"""
WITH refused AS (
    SELECT load_id FROM ({_CHECKED}) WHERE reasons <> '' GROUP BY load_id HAVING count(*) > 2),
loaded AS (
    SELECT product_id, {VALUES}, load_id, line_no FROM ({_GOOD}) ANTI JOIN refused USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_id DESC, line_no DESC) = 1)
SELECT * FROM loaded
UNION ALL
SELECT *, NULL, NULL FROM products ANTI JOIN loaded USING (product_id)
"""

BULK_LOAD_THEN_CATCH_UP = f"""
WITH migrated AS ({BULK_LOAD_REPLACE})
SELECT state.* EXCLUDE (last_seq),
       CASE WHEN last_seq IS NOT NULL THEN 'log'
            WHEN line_no IS NOT NULL THEN 'load' ELSE 'stored' END AS origin
FROM ({products_after_changes_sql(CHANGES, "migrated")}) state LEFT JOIN migrated USING (product_id)
"""
