-- One row per stored (rule, minute, member).
SELECT DISTINCT rule_id, bucket, member, day FROM rollup_members
