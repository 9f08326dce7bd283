"""DuckDB reference queries for the expected output of the changelog jobs."""

VALUES = "product_name, description, weight, category, stock"

CHANGES = f"""
SELECT DISTINCT seq, if(row_kind = 'DELETE', 'DELETE', 'UPSERT') AS change_op,
       logged_at, product_id, {VALUES}
FROM product_changes
WHERE row_kind IN ('INSERT', 'UPDATE_AFTER', 'DELETE') AND product_id IS NOT NULL
"""


def products_after_changes_sql(changes_sql: str, start: str = "products") -> str:
    """Build a query that applies ``changes_sql`` to table ``start``, with each row's ``last_seq``."""
    return f"""
    WITH latest AS (
        SELECT * FROM ({changes_sql})
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
    SELECT product_id, {VALUES}, NULL::BIGINT AS last_seq
    FROM {start} ANTI JOIN latest USING (product_id)
    UNION ALL
    SELECT product_id, {VALUES}, seq FROM latest WHERE change_op = 'UPSERT'
    """


FINAL_PRODUCTS = products_after_changes_sql(CHANGES)

APPLY_CHANGELOG = f"SELECT * EXCLUDE (last_seq) FROM ({FINAL_PRODUCTS})"

NORMALIZE_CHANGELOG = f"SELECT * EXCLUDE (logged_at) FROM ({CHANGES})"

COMPACT_CHANGES = f"""
SELECT product_id, seq, change_op, {VALUES} FROM ({CHANGES})
QUALIFY seq = max(seq) OVER (PARTITION BY product_id)
"""

_UPPER_SKU = (
    "translate(sku, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)

COMPACT_BY_COMPUTED_KEY = f"""
SELECT * FROM (
    SELECT DISTINCT seq, nullif(trim({_UPPER_SKU}, ' '), '') AS compaction_key,
           if(row_kind = 'DELETE', 'DELETE', 'UPSERT') AS change_op, product_id, sku, stock
    FROM product_changes WHERE row_kind IN ('INSERT', 'UPDATE_AFTER', 'DELETE'))
QUALIFY compaction_key IS NULL OR seq = max(seq) OVER (PARTITION BY compaction_key)
"""

_UPSERTS = f"SELECT * FROM ({CHANGES}) WHERE change_op = 'UPSERT'"

UPSERT_COLUMN_SUBSET = f"""
SELECT product_id, if(p.product_id IS NULL, 'unnamed', p.product_name) AS product_name,
       p.description, written.weight, p.category, written.stock
FROM ({products_after_changes_sql(_UPSERTS)}) written LEFT JOIN products p USING (product_id)
"""

INSERT_IF_ABSENT = f"""
WITH links AS (SELECT product_id, category FROM products WHERE category IS NOT NULL)
SELECT *, false AS added FROM links
UNION ALL
SELECT *, true FROM (
    SELECT product_id, category FROM ({_UPSERTS}) WHERE category IS NOT NULL
    EXCEPT SELECT * FROM links)
"""

APPEND_KEYLESS_ROWS = f"""
SELECT * FROM products
UNION ALL
SELECT product_id, {VALUES} FROM product_changes WHERE row_kind = 'INSERT'
"""

DELETE_BY_KEY = """
SELECT * FROM products
ANTI JOIN (SELECT product_id FROM product_changes WHERE row_kind = 'DELETE') USING (product_id)
"""

APPLY_IGNORING_DELETES = products_after_changes_sql(_UPSERTS)

_RETRACTING_CHANGES = """
SELECT *, if(row_kind IN ('INSERT', 'UPDATE_AFTER'), 'UPSERT', 'DELETE') AS change_op
FROM product_changes WHERE product_id IS NOT NULL
"""

APPLY_WITH_RETRACTIONS = f"SELECT * EXCLUDE (last_seq) FROM ({products_after_changes_sql(_RETRACTING_CHANGES)})"

_PRODUCTS_THEN_CHANGES = f"""
SELECT NULL::BIGINT AS seq, 'UPSERT' AS change_op, * FROM products
UNION ALL {NORMALIZE_CHANGELOG}
"""

_LAST_NON_NULL = ", ".join(
    f"last({name} ORDER BY seq NULLS FIRST) FILTER ({name} IS NOT NULL) AS {name}"
    for name in VALUES.split(", ")
)

PARTIAL_UPDATE_ROWS = f"""
SELECT product_id, {_LAST_NON_NULL}
FROM (
    SELECT *, max(seq) FILTER (change_op = 'DELETE') OVER (PARTITION BY product_id) AS deleted_at
    FROM ({_PRODUCTS_THEN_CHANGES}))
WHERE deleted_at IS NULL OR seq > deleted_at
GROUP BY product_id
"""

MAP_EVENTS_TO_CHANGES = """
SELECT user_id, event_id, event_type, ts, value FROM events
WHERE user_id IS NOT NULL AND event_type IN ('signup', 'click', 'purchase', 'error')
QUALIFY event_type <> 'error' AND 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY event_id DESC, ts DESC NULLS LAST, event_type DESC, value DESC NULLS LAST)
"""

APPLY_WRITE_EXPRESSIONS = f"""
SELECT stored_sku AS sku, product_id, (weight * 1000)::DECIMAL(20,7) AS weight_g, seq AS last_seq
FROM (
    SELECT *, if(row_kind = 'DELETE', sku, {_UPPER_SKU}) AS stored_sku FROM product_changes
    WHERE sku IS NOT NULL AND row_kind IN ('INSERT', 'UPDATE_AFTER', 'DELETE'))
QUALIFY row_kind <> 'DELETE' AND row_number() OVER (PARTITION BY stored_sku ORDER BY seq DESC) = 1
"""

_CHANGES_AFTER_SNAPSHOT = f"""
SELECT * FROM ({CHANGES})
WHERE seq >= (SELECT min(seq) FROM product_changes WHERE logged_at >= DATE '2025-03-17')
"""

SNAPSHOT_THEN_LOG = f"""
SELECT product_id, {VALUES}, if(last_seq IS NULL, 'snapshot', 'log') AS origin, last_seq
FROM ({products_after_changes_sql(_CHANGES_AFTER_SNAPSHOT)})
"""


def _products_as_of_sql(day: str) -> str:
    prior_changes_sql = f"SELECT * FROM ({CHANGES}) WHERE logged_at < DATE '{day}'"
    return f"SELECT DATE '{day}' AS as_of, * FROM ({products_after_changes_sql(prior_changes_sql)})"


TABLE_AS_OF = " UNION ALL ".join(
    map(_products_as_of_sql, ["2025-03-10", "2025-03-17", "2025-03-24", "2025-03-31"])
)

CHANGE_HISTORY_INTERVALS = f"""
WITH effective AS (
    SELECT *, CASE WHEN change_op = 'UPSERT' THEN struct_pack({VALUES}) END AS state
    FROM ({_PRODUCTS_THEN_CHANGES})
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY seq NULLS FIRST))
SELECT product_id, count(state) OVER in_order AS version_no,
       seq AS from_seq, lead(seq) OVER in_order AS to_seq, {VALUES}
FROM effective
WINDOW in_order AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
QUALIFY change_op = 'UPSERT'
"""

_DIFFERING = ", ".join(
    f"CASE WHEN c.{name} IS DISTINCT FROM p.{name} THEN '{name}' END"
    for name in VALUES.split(", ")
)

NET_CHANGES = f"""
SELECT * FROM (
    SELECT coalesce(c.product_id, p.product_id) AS product_id,
           CASE WHEN p.product_id IS NULL THEN 'INSERT'
                WHEN c.product_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS net_op,
           CASE WHEN net_op = 'UPDATE' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns,
           c.* EXCLUDE (product_id)
    FROM ({APPLY_CHANGELOG}) c FULL JOIN products p ON c.product_id = p.product_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

CHANGELOG_AUDIT = f"""
WITH log AS (
    SELECT NULL::BIGINT AS seq, 'STORED' AS row_kind, product_id, struct_pack({VALUES}) AS image
    FROM products
    UNION
    SELECT seq, row_kind, product_id, struct_pack({VALUES})
    FROM product_changes WHERE product_id IS NOT NULL),
checked AS (
    SELECT *, last_value(
        CASE WHEN row_kind IN ('STORED', 'INSERT', 'UPDATE_AFTER', 'DELETE')
             THEN struct_pack(seq, row_kind, image) END IGNORE NULLS) OVER earlier AS met
    FROM log
    WINDOW earlier AS (PARTITION BY product_id ORDER BY seq NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, product_id,
       CASE WHEN row_kind = 'INSERT' AND live THEN 'insert_existing'
            WHEN row_kind IN ('UPDATE_BEFORE', 'UPDATE_AFTER') AND NOT live THEN 'update_missing'
            WHEN row_kind = 'DELETE' AND NOT live THEN 'delete_missing'
            WHEN row_kind = 'UPDATE_BEFORE' AND image IS DISTINCT FROM met.image THEN 'stale_before'
       END AS finding,
       met.seq AS previous_seq
FROM (SELECT *, coalesce(met.row_kind <> 'DELETE', false) AS live FROM checked)
WHERE finding IS NOT NULL
"""
