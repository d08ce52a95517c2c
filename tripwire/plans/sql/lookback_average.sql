-- Needs rule_table. Sum of totals over sum of n of cells with a total, over each avg rule's lookback, every hour.
WITH cur AS (SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1),
rules AS (
  SELECT rule_id, time_num * CASE time_unit WHEN 'min' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 END AS r
  FROM rule_table WHERE stats_type = 'avg' AND time_unit IN ('min', 'hour', 'day')),
pts AS (SELECT unnest(generate_series(TIMESTAMPTZ '2023-12-01 01:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00',
                                      INTERVAL 1 HOUR)) AS as_of)
SELECT r.rule_id, p.as_of, sum(c.total) / sum(c.n) AS final_value
FROM rules r CROSS JOIN pts p JOIN cur c ON c.rule_id = r.rule_id AND c.bucket >= p.as_of - to_seconds(r.r) AND c.bucket < p.as_of + INTERVAL 1 MINUTE
WHERE c.total IS NOT NULL
GROUP BY r.rule_id, p.as_of
HAVING sum(c.n) > 0
