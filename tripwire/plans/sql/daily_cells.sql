-- Current cells compacted to days 2024-01-30 .. 2024-03-31, with daily averages.
WITH cur AS (SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1)
SELECT rule_id, day, group_key, sum(n) AS n, sum(total) AS total, min(lo) AS lo, max(hi) AS hi,
       CASE WHEN sum(total) IS NOT NULL AND sum(n) > 0 THEN sum(total) / sum(n) END AS daily_avg
FROM cur
WHERE day >= DATE '2024-01-30' AND day < DATE '2024-04-01'
GROUP BY rule_id, day, group_key
