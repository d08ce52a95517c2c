-- Stored cells of the whole previous UTC day of each point in time, per stored rule id.
WITH cur AS (SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1),
periods(as_of, period_start, period_end) AS (VALUES
  (TIMESTAMPTZ '2024-01-17 10:30:20+00', TIMESTAMPTZ '2024-01-16 00:00:00+00', TIMESTAMPTZ '2024-01-17 00:00:00+00'),
  (TIMESTAMPTZ '2024-01-21 12:00:00+00', TIMESTAMPTZ '2024-01-20 00:00:00+00', TIMESTAMPTZ '2024-01-21 00:00:00+00'),
  (TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2023-12-31 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
  (TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00'),
  (TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-02-29 00:00:00+00', TIMESTAMPTZ '2024-03-01 00:00:00+00')),
ids AS (SELECT DISTINCT rule_id FROM cur)
SELECT p.as_of, i.rule_id, p.period_start, p.period_end, count(c.rule_id) AS cells, coalesce(sum(c.n), 0) AS n
FROM periods p CROSS JOIN ids i
LEFT JOIN cur c ON c.rule_id = i.rule_id AND c.bucket >= p.period_start AND c.bucket < p.period_end
GROUP BY p.as_of, i.rule_id, p.period_start, p.period_end
