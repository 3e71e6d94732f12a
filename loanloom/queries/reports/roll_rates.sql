-- uses: bucket_moves
SELECT from_bucket,
       to_bucket,
       count(*) AS moves,
       round(100000 * moves // sum(moves) OVER (PARTITION BY from_bucket) * 0.00001, 4)
           ::DECIMAL(5, 4) AS roll_rate
FROM bucket_moves
WHERE to_bucket IS NOT NULL
GROUP BY from_bucket, to_bucket
