-- uses: dpd_buckets bucket_moves roll_rates
WITH RECURSIVE buckets AS (SELECT bucket FROM dpd_buckets UNION ALL SELECT '90+ DPD'),
rates AS (
    SELECT leaving.bucket AS source, entering.bucket AS target,
           coalesce(coalesce(moves, 0) / sum(moves) OVER (PARTITION BY leaving.bucket),
                    (source = target)::DOUBLE) AS rate
    FROM buckets AS leaving
    JOIN buckets AS entering ON true
    LEFT JOIN roll_rates ON from_bucket = leaving.bucket AND to_bucket = entering.bucket
),
mixes (step, dpd_bucket, expected_loans) AS (
    SELECT 0, bucket, count(from_bucket)::DOUBLE
    FROM buckets
    LEFT JOIN bucket_moves ON from_bucket = bucket AND to_bucket IS NULL
    GROUP BY bucket
    UNION ALL
    SELECT step + 1, target, sum(expected_loans * rate)
    FROM mixes
    JOIN rates ON source = dpd_bucket
    WHERE step < 12
    GROUP BY step, target
)
SELECT *, expected_loans / nullif(sum(expected_loans) OVER (PARTITION BY step), 0) AS share
FROM mixes
