-- The days-past-due buckets with their inclusive ranges. Any other delay is '90+ DPD'.
SELECT *
FROM (VALUES ('Current', 0, 0), ('1-29 DPD', 1, 29), ('30-59 DPD', 30, 59), ('60-89 DPD', 60, 89))
    AS buckets (bucket, from_days, to_days)
