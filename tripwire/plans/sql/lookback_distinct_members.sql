-- Needs rule_table. Distinct stored members over each distinct rule's lookback, every hour, 0 when none.
WITH cur AS (SELECT DISTINCT rule_id, bucket, member FROM rollup_members),
rules AS (
  SELECT rule_id, time_num * CASE time_unit WHEN 'min' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 END AS r
  FROM rule_table WHERE stats_type = 'distinct' AND time_unit IN ('min', 'hour', 'day')),
pts AS (SELECT unnest(generate_series(TIMESTAMPTZ '2023-12-01 01:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00',
                                      INTERVAL 1 HOUR)) AS as_of)
SELECT r.rule_id, p.as_of, CAST(count(DISTINCT c.member) AS DOUBLE) AS final_value
FROM rules r CROSS JOIN pts p LEFT JOIN cur c ON c.rule_id = r.rule_id AND c.bucket >= p.as_of - to_seconds(r.r) AND c.bucket < p.as_of + INTERVAL 1 MINUTE
GROUP BY r.rule_id, p.as_of
