"""Streaming monitoring reports that do not modify the loan book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.operators import feed, vintage
from loanloom.operators.frames import merge_partial_totals
from loanloom.operators.staging import stage_customers, stage_loans, stage_payments
from loanloom.sources.batch_table import BatchTable
from loanloom.streaming.job import MicroBatchJob

POSTINGS_SCHEMA = (
    "posting_date date, status string, messages bigint, past_due_messages bigint, "
    "amount_due decimal(24,2), amount_paid decimal(24,2)"
)
ALERT_SCHEMA = "loan_id bigint, customer_id bigint, region string, message_id bigint, posted_at timestamp_ntz"
COHORT_SCHEMA = "vintage_month date, months_on_book int, loans_in_cohort bigint, cumulative_defaults bigint"


class DailyPostingsJob(MicroBatchJob):
    """Deduplicate the payment feed and aggregate it by posting date and status.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every message id
    seen, but no other message fields.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = BatchTable(spark, f"{folder}/daily_postings", POSTINGS_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = feed.daily_postings(stream_df.dropDuplicates(["message_id"]))
        return super()._writer(totals_df).outputMode("complete")

    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        if self.totals.has(batch_name):
            # Spark only commits state when a batch is evaluated, so force evaluation on replay.
            batch_df.write.save(format="noop", mode="append")
        self.totals.replace(batch_name, batch_df)

    def read(self) -> DataFrame:
        return self.totals.read()


class DefaultAlertsJob(MicroBatchJob):
    """Emit one alert per loan that is defaulted in the feed but not yet in the loan book.

    Each alert references the earliest default message and is updated if an earlier one arrives late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, loans: DataFrame, customers: DataFrame
    ):
        self.loans = stage_loans(loans).select("loan_id", "customer_id", "loan_status")
        self.customers = stage_customers(customers).select("customer_id", "region")
        super().__init__(spark, folder, self.loans, self.customers)
        self.alerts = BatchTable(
            spark,
            f"{folder}/default_alerts",
            ALERT_SCHEMA,
            "loan_id",
            feed.earliest_alerts,
        )

    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        self.alerts.upsert(
            batch_name, feed.default_alerts(batch_df, self.loans, self.customers)
        )
        self.alerts.compact_if_due()

    def read(self) -> DataFrame:
        return self.alerts.read()


class VintageAnalysisJob(MicroBatchJob):
    """Maintain the vintage report from a stream of installments, assuming each is posted once.

    Each micro-batch is aggregated like the full ledger, with the same skew handling for pooled
    loans, and merged into the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str, loans: DataFrame):
        self.loans = stage_loans(loans).select("loan_id", "origination_date")
        super().__init__(spark, folder, self.loans)
        self.counts = BatchTable(spark, f"{folder}/vintage_analysis", COHORT_SCHEMA)

    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        batch_counts_df = vintage.cohort_counts(self.loans, stage_payments(batch_df))
        self.counts.replace(
            batch_name,
            merge_partial_totals(
                [self.counts.read(), batch_counts_df], by=vintage.COHORT_COLUMNS
            ),
        )

    def read(self) -> DataFrame:
        return vintage.with_cohort_rate(self.counts.read()).orderBy(
            *vintage.COHORT_COLUMNS
        )
