"""DuckDB reference queries for the expected output of the capture jobs.

Jobs that decode decimals are omitted because DuckDB parses fractional JSON numbers as doubles.
"""


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END"


def _row_image_field_sql(extractor, field: str) -> str:
    return f"if(op = 'd', {extractor(f'$.before.{field}')}, {extractor(f'$.after.{field}')})"


DATA_EVENTS = f"""
SELECT * FROM (
    SELECT seq, doc, {_json_string_sql("$.op")} AS op,
           {_json_string_sql("$.source.db")} AS db_name, {_json_string_sql("$.source.table")} AS table_name,
           {_json_integer_sql("$.source.ts_ms")} AS commit_ms, {_json_string_sql("$.source.gtid")} AS gtid,
           {_json_string_sql("$.source.file")} AS log_file, {_json_integer_sql("$.source.pos")} AS log_pos,
           {_json_integer_sql("$.source.row")} AS log_row
    FROM (SELECT DISTINCT seq, CASE WHEN json_valid(envelope) THEN envelope END AS doc
          FROM change_envelopes))
WHERE op IN ('r', 'c', 'u', 'd') AND db_name IS NOT NULL AND table_name IS NOT NULL
  AND json_type(doc, if(op = 'd', '$.before', '$.after')) = 'OBJECT'
"""

FILTER_AND_RENAME_TABLES = f"""
SELECT seq, db_name, table_name, op,
       db_name AS target_db, 'ods_' || table_name || '_v1' AS target_table
FROM ({DATA_EVENTS})
WHERE regexp_full_match(db_name, 'shop_.*')
  AND regexp_full_match(table_name, 'orders_.*|customer.*|stock')
  AND NOT regexp_full_match(table_name, '.*_bak|.*_drafts')
"""

SPLIT_BY_TABLE = f"""
SELECT db_name, table_name,
       count(*) FILTER (op = 'r') AS snapshot_rows, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT db_name, table_name FROM source_columns)
LEFT JOIN ({DATA_EVENTS}) USING (db_name, table_name)
GROUP BY ALL
"""

APPLY_TRUNCATES = f"""
SELECT seq, db_name, table_name, op, reset_seq
FROM ({DATA_EVENTS})
LEFT JOIN (SELECT db_name, table_name, max(seq) AS reset_seq FROM schema_events
           WHERE kind IN ('TRUNCATE', 'DROP') GROUP BY ALL) USING (db_name, table_name)
WHERE reset_seq IS NULL OR seq >= reset_seq
"""

SCHEMA_DRIFT_REPORT = f"""
WITH upserts AS (SELECT * FROM ({DATA_EVENTS}) WHERE op <> 'd'),
seen AS (
    SELECT seq, db_name, table_name, unnest(json_keys(doc, '$.after')) AS field_name FROM upserts),
expected AS (
    SELECT seq, db_name, table_name, column_name
    FROM upserts JOIN source_columns USING (db_name, table_name))
SELECT db_name, table_name, field_name, finding,
       count(*) AS event_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, 'unknown' AS finding FROM (FROM seen EXCEPT FROM expected)
      UNION ALL
      SELECT *, 'missing' FROM (FROM expected EXCEPT FROM seen))
GROUP BY ALL
"""

SHARD_KEY_COLLISIONS = f"""
WITH shard_events AS (
    SELECT *, {_row_image_field_sql(_json_integer_sql, "order_id")} AS order_id,
           {_json_integer_sql("$.before.order_id")} AS old_id
    FROM ({DATA_EVENTS})
    WHERE regexp_full_match(db_name, 'shop_.*') AND regexp_full_match(table_name, 'orders_[0-9]+')
      AND order_id IS NOT NULL),
per_shard AS (
    SELECT order_id, max(seq) AS seq, arg_max(alive, seq) AS alive
    FROM (SELECT db_name, table_name, order_id, seq, op <> 'd' AS alive FROM shard_events
          UNION ALL
          SELECT db_name, table_name, old_id, seq, false FROM shard_events
          WHERE op = 'u' AND old_id <> order_id)
    GROUP BY db_name, table_name, order_id)
SELECT order_id, count(*) AS shard_count, count(*) FILTER (alive) AS live_shards,
       arg_max(alive, seq) AS merged_alive, live_shards - merged_alive::BIGINT AS lost_rows
FROM per_shard GROUP BY order_id HAVING count(*) > 1
"""

REPLAY_FROM_EARLIEST = f"""
WITH stock_events AS (
    SELECT *, {_row_image_field_sql(_json_string_sql, "warehouse")} AS warehouse,
           {_row_image_field_sql(_json_integer_sql, "sku_id")} AS sku_id,
           TRY_CAST({_json_integer_sql("$.after.quantity")} AS INTEGER) AS quantity,
           {_json_string_sql("$.before.warehouse")} AS old_warehouse,
           {_json_integer_sql("$.before.sku_id")} AS old_sku_id
    FROM ({DATA_EVENTS})
    WHERE table_name = 'stock' AND op <> 'r' AND warehouse IS NOT NULL AND sku_id IS NOT NULL)
SELECT db_name, warehouse, sku_id, quantity, seq AS last_seq
FROM (SELECT db_name, warehouse, sku_id, quantity, seq, op <> 'd' AS alive FROM stock_events
      UNION ALL
      SELECT db_name, old_warehouse, old_sku_id, NULL, seq, false FROM stock_events WHERE op = 'u')
QUALIFY alive AND 1 = row_number() OVER (
    PARTITION BY db_name, warehouse, sku_id ORDER BY seq DESC, alive DESC)
"""

REPLAY_FROM_POSITION = f"""
SELECT seq, db_name, table_name, op, log_file, log_pos, log_row
FROM (SELECT *, dense_rank() OVER (ORDER BY log_file, log_pos) AS event_no
      FROM ({DATA_EVENTS})
      WHERE op <> 'r' AND log_pos IS NOT NULL AND log_row IS NOT NULL
        AND (log_file > 'binlog.000343' OR log_file = 'binlog.000343' AND log_pos >= 900000000))
WHERE event_no > 3 OR event_no = 3 AND log_row >= 1
"""

_TRANSACTIONS = f"""
SELECT *, CASE WHEN usable THEN split_part(gtid, ':', 1) END AS server_uuid,
       CASE WHEN usable THEN split_part(gtid, ':', 2)::BIGINT END AS txn_no
FROM (SELECT *, regexp_full_match(gtid, '[^:]+:[0-9]{{1,18}}') AS usable FROM ({DATA_EVENTS}))
"""

REPLAY_AFTER_GTID_SET = f"""
SELECT seq, db_name, table_name, op, server_uuid, txn_no FROM ({_TRANSACTIONS}) e
WHERE op <> 'r' AND NOT EXISTS (
    FROM applied_gtids a
    WHERE a.server_uuid = e.server_uuid AND e.txn_no BETWEEN a.first_txn AND a.last_txn)
"""

ADVANCE_GTID_SET = f"""
WITH ranges AS (
    SELECT server_uuid, first_txn, last_txn FROM applied_gtids WHERE first_txn <= last_txn
    UNION
    SELECT server_uuid, txn_no, txn_no FROM ({_TRANSACTIONS}) WHERE usable),
marked AS (
    SELECT *, coalesce(first_txn::HUGEINT - 1 > max(last_txn) OVER (
        PARTITION BY server_uuid ORDER BY first_txn, last_txn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ranges),
runs AS (
    SELECT server_uuid, min(first_txn) AS first_txn, max(last_txn) AS last_txn
    FROM (SELECT *, sum(opens::INTEGER) OVER (
              PARTITION BY server_uuid ORDER BY first_txn, last_txn) AS run_no FROM marked)
    GROUP BY server_uuid, run_no)
SELECT *, lead(first_txn) OVER (PARTITION BY server_uuid ORDER BY first_txn) - last_txn - 1
    AS missing_after
FROM runs
"""
