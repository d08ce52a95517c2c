-- Needs rule_table. Average of all stored measures per baseline rule and calendar day, Monday week or month.
WITH cur AS (SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1),
rules AS (SELECT rule_id, baseline_range FROM rule_table WHERE stats_type = 'baseline'),
cells AS (
  SELECT c.rule_id, c.n, c.total,
         CASE r.baseline_range WHEN 'yesterday' THEN date_trunc('day', c.bucket)
                               WHEN 'lastweek' THEN date_trunc('week', c.bucket)
                               ELSE date_trunc('month', c.bucket) END AS period_start,
         r.baseline_range
  FROM cur c JOIN rules r ON c.rule_id = r.rule_id
  WHERE c.total IS NOT NULL)
SELECT rule_id, period_start,
       CASE baseline_range WHEN 'yesterday' THEN period_start + INTERVAL 1 DAY
                           WHEN 'lastweek' THEN period_start + INTERVAL 7 DAY
                           ELSE period_start + INTERVAL 1 MONTH END AS period_end,
       sum(total) / sum(n) AS baseline_value
FROM cells
GROUP BY rule_id, period_start, baseline_range
HAVING sum(n) > 0
