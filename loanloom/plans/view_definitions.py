"""Staging and KPI view definitions, written in Spark SQL so they can be persisted in a catalog.

Each view returns the same result as the operator of the same name. A view cannot inspect the data
before planning, so potentially skewed join keys are handled either by pre-aggregating on the key
or by writing the join so that adaptive query execution (AQE) can split skewed partitions.
``{db}`` is a placeholder for the database name followed by a dot, or for an empty string.
"""

from loanloom.functions.arithmetic import MONEY_TOTAL, RATIO, SHARE
from loanloom.functions.labels import DEFAULTED, DPD_BUCKET_EDGES, DPD_BUCKETS, UNKNOWN

# Number of salt buckets used to spread customers with the same exposure across tasks.
RANK_SALTS = 1024


def _ratio_sql(numerator: str, denominator: str, result_type: str = RATIO) -> str:
    """Return the SQL equivalent of ``functions.arithmetic.safe_ratio``."""
    dividend, divisor = (
        f"CAST({operand} AS decimal(28,4))" for operand in (numerator, denominator)
    )
    quotient = f"({dividend} - {dividend} % ({divisor} * 0.00001)) / {divisor}"
    return (
        f"CAST(CASE WHEN {divisor} != 0 THEN round({quotient}, 4) END AS {result_type})"
    )


_DPD_BUCKET_CASES_SQL = " ".join(
    f"WHEN coalesce(days_late, 0) < {edge} THEN '{bucket}'"
    for edge, bucket in [(0, DPD_BUCKETS[-1]), *zip(DPD_BUCKET_EDGES, DPD_BUCKETS)]
)
_DEFAULT_COUNT_SQL = f"sum(int(loan_status <=> '{DEFAULTED}'))"
_BALANCES_SQL = f"""
    SELECT loan_id, CAST(sum(amount_due - amount_paid) AS {MONEY_TOTAL}) AS balance,
           bool_or(days_late != 0) AS ever_delinquent
    FROM {{db}}stg_payments GROUP BY loan_id"""
_EXPOSED_LOANS_SQL = f"""
    SELECT loan_id, customer_id, loan_amount, balance
    FROM {{db}}stg_loan JOIN ({_BALANCES_SQL}) USING (loan_id)
    WHERE loan_status = '{DEFAULTED}'"""
_EXPOSED_CUSTOMERS_SQL = f"""
    SELECT customer_id, region, income_band, total_ead
    FROM (SELECT customer_id, CAST(coalesce(sum(balance), 0) AS {MONEY_TOTAL}) AS total_ead
          FROM ({_EXPOSED_LOANS_SQL}) GROUP BY customer_id)
    JOIN {{db}}stg_customer USING (customer_id)"""

# Subqueries shared by the exposure views. Each depends on the previous one and has at most one row
# per loan. While a subquery is cached, Spark reuses the cached result in every view.
SHARED_SUBQUERIES = (_BALANCES_SQL, _EXPOSED_LOANS_SQL, _EXPOSED_CUSTOMERS_SQL)

# Views are listed in dependency order.
VIEWS = {
    "stg_customer": f"""
        SELECT customer_id, coalesce(age, 0) AS age, coalesce(income, 0) AS income,
               coalesce(income_band, '{UNKNOWN}') AS income_band,
               coalesce(employment_type, '{UNKNOWN}') AS employment_type,
               coalesce(region, '{UNKNOWN}') AS region, signup_date
        FROM {{db}}dim_customer WHERE customer_id IS NOT NULL""",
    "stg_loan": f"""
        SELECT loan_id, customer_id, coalesce(loan_type, '{UNKNOWN}') AS loan_type, loan_amount,
               interest_rate, term_months, origination_date, upper(trim(loan_status)) AS loan_status
        FROM {{db}}dim_loan WHERE loan_id IS NOT NULL AND loan_amount > 0""",
    "stg_payments": f"""
        SELECT payment_id, loan_id, due_date, paid_date, coalesce(amount_due, 0) AS amount_due,
               coalesce(amount_paid, 0) AS amount_paid, coalesce(days_late, 0) AS days_late,
               upper(trim(status)) AS status,
               CASE {_DPD_BUCKET_CASES_SQL} ELSE '{DPD_BUCKETS[-1]}' END AS dpd_bucket
        FROM {{db}}fact_payments WHERE payment_id IS NOT NULL""",
    "kpi_default_rate_overall": f"""
        SELECT {_ratio_sql(_DEFAULT_COUNT_SQL, "count(*)", SHARE)} AS default_rate, count(*) AS total_loans,
               {_DEFAULT_COUNT_SQL} AS defaulted_loans
        FROM {{db}}stg_loan""",
    "kpi_default_rate_by_month": f"""
        SELECT trunc(origination_date, 'month') AS origination_month, count(*) AS loans_originated,
               {_DEFAULT_COUNT_SQL} AS defaults, {_ratio_sql(_DEFAULT_COUNT_SQL, "count(*)", SHARE)} AS default_rate
        FROM {{db}}stg_loan GROUP BY origination_month ORDER BY origination_month""",
    "kpi_default_rate_mom_change": f"""
        SELECT origination_month, default_rate,
               lag(default_rate) OVER in_order AS prev_month_default_rate,
               CAST(default_rate - lag(default_rate) OVER in_order AS {SHARE}) AS mom_change,
               lead(default_rate) OVER in_order AS next_month_default_rate
        FROM {{db}}kpi_default_rate_by_month WINDOW in_order AS (ORDER BY origination_month)""",
    "kpi_default_rate_rolling_avg": f"""
        SELECT origination_month, default_rate,
               {_ratio_sql("rates", "months", SHARE)} AS rolling_3mo_avg_default_rate
        FROM (SELECT *, sum(default_rate) OVER recent AS rates, count(*) OVER recent AS months
              FROM {{db}}kpi_default_rate_by_month
              WINDOW recent AS (ORDER BY origination_month ROWS 2 PRECEDING))""",
    "kpi_default_rate_by_segment": f"""
        SELECT region, income_band, loan_type, sum(loans) AS total_loans, sum(lost) AS defaults,
               {_ratio_sql("sum(lost)", "sum(loans)", SHARE)} AS default_rate
        FROM (SELECT customer_id, loan_type, count(*) AS loans, {_DEFAULT_COUNT_SQL} AS lost
              FROM {{db}}stg_loan GROUP BY customer_id, loan_type)
        JOIN {{db}}stg_customer USING (customer_id)
        GROUP BY region, income_band, loan_type""",
    "kpi_funnel": """
        SELECT region, income_band, loan_type, total_loans AS loans_approved,
               defaults AS loans_defaulted, default_rate
        FROM {db}kpi_default_rate_by_segment ORDER BY default_rate DESC""",
    "kpi_delinquency_buckets": f"""
        SELECT dpd_bucket, installment_count, total_amount_due,
               {_ratio_sql("installment_count", "installments", SHARE)} AS pct_of_installments
        FROM (SELECT dpd_bucket, count(*) AS installment_count,
                     CAST(sum(amount_due) AS {MONEY_TOTAL}) AS total_amount_due,
                     sum(count(*)) OVER () AS installments
              FROM {{db}}stg_payments GROUP BY dpd_bucket)""",
    "kpi_portfolio_at_risk": f"""
        SELECT {_ratio_sql("balance_at_risk", "total_outstanding")} AS portfolio_at_risk_ratio, *
        FROM (SELECT CAST(sum(if(ever_delinquent, balance, 0)) AS {MONEY_TOTAL}) AS balance_at_risk,
                     CAST(sum(balance) AS {MONEY_TOTAL}) AS total_outstanding
              FROM ({_BALANCES_SQL}))""",
    "kpi_ead_lgd": f"""
        SELECT loan_id, loan_amount, balance AS ead, {_ratio_sql("balance", "loan_amount")} AS lgd_ratio
        FROM ({_EXPOSED_LOANS_SQL})""",
    "kpi_recovery_rate": f"""
        SELECT CAST(1 - {_ratio_sql("sum(ead)", "sum(loan_amount)")} AS {RATIO}) AS recovery_rate
        FROM {{db}}kpi_ead_lgd""",
    # Like ``operators.windows.rank_by_amount``, this ranks distinct amounts within range buckets.
    "kpi_top_risky_customers": f"""
        WITH exposed AS (
            SELECT *, pmod(hash(customer_id), {RANK_SALTS}) AS salt FROM ({_EXPOSED_CUSTOMERS_SQL})
        ), amounts AS (
            SELECT total_ead, count(*) AS ties, collect_set(salt) AS salts,
                   floor(signum(total_ead) * log1p(abs(total_ead)) * 1000) AS slice
            FROM exposed GROUP BY total_ead
        ), slices AS (
            SELECT slice, sum(sum(ties)) OVER (ORDER BY slice DESC) - sum(ties) AS ahead
            FROM amounts GROUP BY slice
        ), ranks AS (
            SELECT total_ead, salts, ahead - ties + 1
                   + sum(ties) OVER (PARTITION BY slice ORDER BY total_ead DESC) AS risk_rank
            FROM amounts JOIN slices USING (slice)
        )
        SELECT customer_id, region, income_band, total_ead, risk_rank
        FROM exposed
        JOIN (SELECT *, explode(salts) AS salt FROM ranks) USING (total_ead, salt)""",
    # A loan has about one installment per month, so pre-aggregating would hold the whole ledger in
    # memory. The ledger is the hash join's streamed side instead, and AQE handles pooled-loan skew.
    "kpi_vintage_analysis": f"""
        SELECT vintage_month, months_on_book, count(*) AS loans_in_cohort,
               count_if(missed) AS cumulative_defaults,
               {_ratio_sql("count_if(missed)", "count(*)", SHARE)} AS cohort_default_rate
        FROM (SELECT /*+ SHUFFLE_HASH(loan) */ trunc(origination_date, 'month') AS vintage_month,
                     due_month - 12 * year(origination_date) - month(origination_date)
                         AS months_on_book, missed
              FROM (SELECT loan_id, 12 * year(due_date) + month(due_date) AS due_month,
                           status = '{DEFAULTED}' AS missed
                    FROM {{db}}stg_payments)
              JOIN {{db}}stg_loan AS loan USING (loan_id))
        GROUP BY vintage_month, months_on_book ORDER BY vintage_month, months_on_book""",
    "kpi_cohort_6mo_snapshot": """
        SELECT vintage_month, loans_in_cohort, cumulative_defaults, cohort_default_rate,
               bigint(rank() OVER (ORDER BY cohort_default_rate DESC)) AS worst_cohort_rank
        FROM {db}kpi_vintage_analysis WHERE months_on_book = 6""",
}
