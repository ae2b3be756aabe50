-- Each user's segment on the latest row; ties to the greatest segment, null lowest.
WITH cur AS (
  SELECT user_id, segment, updated_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                                 ORDER BY updated_at DESC, segment DESC NULLS LAST) AS rn
    FROM user_segments) WHERE rn = 1
)
SELECT user_id, segment, updated_at FROM cur
