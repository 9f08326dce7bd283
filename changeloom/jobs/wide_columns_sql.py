"""DuckDB reference queries for the wide-column jobs that do not encode cell values."""

COMPOSITE_ROW_KEYS = """
SELECT *, count(*) OVER (PARTITION BY row_key_hex) AS pairs_sharing
FROM (
    SELECT tenant, entity, hex(coalesce(tenant || ':', '') || coalesce(entity, '')) AS row_key_hex,
           count(DISTINCT seq) AS changes
    FROM attribute_changes GROUP BY tenant, entity)
"""

FAMILY_DELETE_MARKERS = """
WITH deletes AS (
    SELECT DISTINCT * FROM account_changes WHERE row_kind = 'DELETE' AND rowkey IS NOT NULL)
SELECT seq, 'profile' AS col_family, unnest(['nickname', 'age', 'verified']) AS qualifier,
       hex(rowkey) AS row_key_hex
FROM deletes
WHERE profile.nickname IS NOT NULL OR profile.age IS NOT NULL OR profile.verified IS NOT NULL
UNION ALL
SELECT seq, 'wallet', unnest(['visits', 'balance', 'last_seen']), hex(rowkey)
FROM deletes
WHERE wallet.visits IS NOT NULL OR wallet.balance IS NOT NULL OR wallet.last_seen IS NOT NULL
"""

ROW_DELETE_MARKERS = """
SELECT seq, unnest(['reading', 'volts', 'health', 'firmware', 'event_ms']) AS qualifier,
       hex(site || ':') || lpad(hex(meter_id), 16, '0') AS row_key_hex, event_ms AS version_ms
FROM (SELECT DISTINCT seq, site, meter_id, event_ms FROM meter_changes
      WHERE row_kind = 'DELETE' AND site IS NOT NULL AND meter_id IS NOT NULL)
"""
