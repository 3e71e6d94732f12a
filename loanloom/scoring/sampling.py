"""Deterministic stratified train/test splits and cross-validation folds.

Within each class, loans are ordered by a seeded hash of their ID and assigned by row number. Each
split gets its share of each class to within one loan, regardless of input order or partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.windows import SlicedWindow
from loanloom.scoring.features import LABEL, filter_labelled

SEED = 42
TEST_FRACTION = 0.25
TRAIN, TEST = "train", "test"

# Hashes are uniformly distributed, so their leading bits give balanced ranges without sampling.
SLICE_BITS = 14


def stratified_split(
    features_df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``train`` or ``test`` for labelled loans, null otherwise."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    row_number = F.col("_turn")
    is_test = F.floor(row_number * test_fraction + 0.5) > F.floor(
        (row_number - 1) * test_fraction + 0.5
    )
    split = F.when(F.isnotnull(LABEL), F.when(is_test, TEST).otherwise(TRAIN))
    return _build_stratified_window(features_df, seed).select(
        *features_df.columns, split.alias("split")
    )


def stratified_folds(
    features_df: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Return the labelled loans with a ``fold`` column from 0 to ``num_folds - 1``."""
    fold = (F.col("_turn") % num_folds).cast("int")
    return _build_stratified_window(filter_labelled(features_df), seed).select(
        *features_df.columns, fold.alias("fold")
    )


def _build_stratified_window(features_df: DataFrame, seed: int) -> DataFrame:
    return (
        SlicedWindow.sliced_by(
            features_df.withColumn("_lot", F.xxhash64(F.lit(seed), "loan_id")),
            F.shiftright("_lot", 64 - SLICE_BITS),
            order_by=["_lot", "loan_id"],
            group_by=[LABEL],
        )
        .with_row_number("_turn")
        .result()
    )
