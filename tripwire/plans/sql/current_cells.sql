-- Current value of every stored minute cell: the columns of its latest write.
SELECT rule_id, bucket, group_key, n, total, lo, hi, day, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY rule_id, bucket, group_key ORDER BY written_at DESC) AS rn
        FROM rollup_cells)
  WHERE rn = 1
