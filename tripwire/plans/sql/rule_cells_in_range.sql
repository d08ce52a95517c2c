-- Current cells of rule 1 with 2024-01-15 <= bucket < 2024-01-16 (UTC).
WITH cur AS (SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1)
SELECT * FROM cur
WHERE rule_id = 1 AND bucket >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND bucket < TIMESTAMPTZ '2024-01-16 00:00:00+00'
