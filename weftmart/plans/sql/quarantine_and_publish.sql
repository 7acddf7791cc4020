SELECT 1 AS attempt, 0::BIGINT AS quarantined_rows, * FROM ({publication})
UNION ALL
SELECT 2, * FROM ({publication_after_quarantine})
