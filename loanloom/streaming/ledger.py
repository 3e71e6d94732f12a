"""Streaming jobs that upsert the payment feed into the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import delinquency
from loanloom.operators.frames import merge_partial_totals
from loanloom.operators.staging import stage_payments
from loanloom.plans.stored_ledger import StoredLedger
from loanloom.sources.batch_table import BatchTable
from loanloom.sources.book import Book
from loanloom.streaming.job import MicroBatchJob

BUCKET_SCHEMA = (
    "dpd_bucket string, installment_count bigint, total_amount_due decimal(24,2)"
)


class LedgerUpsertJob(MicroBatchJob):
    """Upserts the latest state from the payment feed into a copy of the loan book's ledger."""

    def __init__(self, spark: SparkSession, folder: str, book: Book):
        super().__init__(spark, folder)
        self.ledger = StoredLedger.from_book(spark, folder, book)

    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        self.ledger.merge(batch_name, batch_df)

    def read(self) -> DataFrame:
        return self.ledger.read()


class DelinquencyBucketsJob(LedgerUpsertJob):
    """Incrementally maintains the ledger and its days-past-due report.

    The full ledger is aggregated once. Each batch then subtracts its installments' previous values
    from the totals and adds the new ones. Looking up the previous values scans only the payment id
    ranges affected by the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, book: Book):
        super().__init__(spark, folder, book)
        self.totals = BatchTable(spark, f"{folder}/delinquency_buckets", BUCKET_SCHEMA)
        initial_totals_df = delinquency.bucket_totals(
            stage_payments(self.ledger.read())
        )
        self.totals.replace("opening", initial_totals_df)

    def apply_batch(self, batch_name: str, batch_df: DataFrame) -> None:
        super().apply_batch(batch_name, batch_df)
        deltas_df = delinquency.bucket_deltas(
            self.ledger.changes(batch_name, ["days_late", "amount_due"])
        )
        self.totals.replace(
            batch_name,
            merge_partial_totals([self.totals.read(), deltas_df], by=["dpd_bucket"]),
        )

    def read(self) -> DataFrame:
        non_empty_buckets_df = self.totals.read().filter(F.col("installment_count") > 0)
        return delinquency.with_bucket_share(non_empty_buckets_df)
