-- uses: typed_customers
WITH screened AS (
    SELECT * EXCLUDE (raw, fields),
           -- A value is unfitting when it was delivered and typing has lost it.
           CASE WHEN list_count(fields) < len([v FOR v IN to_json(raw) ->> '$.*' IF v <> ''])
                    THEN 'bad_type'
                WHEN customer_id IS NULL THEN 'null_key'
           END AS fault
    FROM (SELECT *, [UNPACK(COLUMNS(* EXCLUDE raw)::VARCHAR)] AS fields FROM typed_customers)
)
SELECT * EXCLUDE fault,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER same_key > 1 OR count(DISTINCT screened) OVER same_key > 1
                THEN 'repeated_key'
            ELSE 'loaded'
       END AS verdict
FROM screened
WINDOW same_key AS (PARTITION BY fault, customer_id)
