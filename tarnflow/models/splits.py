"""Deterministic train/test splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TEST_SPLIT_MODULUS = 5


def assign_split(label: Column, row_id: Column, unlabelled_split: str) -> Column:
    """Assign every fifth id to ``test`` and the rest to ``train``.

    Rows with a null label are assigned to ``unlabelled_split`` instead.
    """
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(row_id % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
