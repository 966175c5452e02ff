"""Class counts and class weights for handling class imbalance."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.functions.numbers import safe_divide
from cardsieve.operators.frames import alias_columns

# Above this fraud weight, a boosted model produces too many false positives for the recall gained.
MAX_POS_WEIGHT = 25.0


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Keep only the rows labelled fraud (1) or legit (0)."""
    return df.filter(F.col(label_col).isin(0, 1))


def _class_counts(label_col: str) -> list[Column]:
    label = F.col(label_col).cast("int")
    fraud_count = F.count_if(label == 1)
    legit_count = F.count_if(label == 0)
    unlabelled_count = F.count("*") - fraud_count - legit_count
    return alias_columns(
        {
            "fraud_rows": fraud_count,
            "legit_rows": legit_count,
            "unlabelled_rows": unlabelled_count,
        }
    )


def _weights() -> dict[str, Column]:
    fraud_count = F.col("fraud_rows")
    legit_count = F.col("legit_rows")
    fraud_divisor = F.greatest(fraud_count, F.lit(1))
    legit_divisor = F.greatest(legit_count, F.lit(1))
    return {
        "fraud_pct": safe_divide(100 * fraud_count, fraud_count + legit_count),
        "fraud_weight": (fraud_count + legit_count) / (2 * fraud_divisor),
        "legit_weight": (fraud_count + legit_count) / (2 * legit_divisor),
        "pos_weight": legit_count / fraud_divisor,
        "capped_pos_weight": F.least(
            legit_count / fraud_divisor, F.lit(MAX_POS_WEIGHT)
        ),
        "trainable": fraud_count > 0,
    }


def class_balance(df: DataFrame, label_col: str, *group_by: str) -> DataFrame:
    """Compute class counts and class weights in one pass, overall or per group.

    ``fraud_weight`` and ``legit_weight`` give both classes the same total weight.
    ``pos_weight`` does the same by upweighting only the fraud class.
    """
    return df.groupBy(*group_by).agg(*_class_counts(label_col)).withColumns(_weights())


def split_report(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count, fraud count and fraud percentage of each dataset split."""
    row_count = F.col("fraud_rows") + F.col("legit_rows") + F.col("unlabelled_rows")
    balance_df = class_balance(df, label_col, "split")
    return balance_df.select(
        "split", row_count.alias("row_count"), "fraud_rows", "fraud_pct"
    )


@dataclass(frozen=True)
class Balance:
    """The collected ``class_balance`` result for one DataFrame."""

    fraud_rows: int
    legit_rows: int
    unlabelled_rows: int
    fraud_pct: float
    fraud_weight: float
    legit_weight: float
    pos_weight: float
    capped_pos_weight: float
    trainable: bool

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> "Balance":
        """Compute the class balance in one scan of the label column."""
        return cls(**class_balance(df, label_col).first().asDict())

    @property
    def labelled_rows(self) -> int:
        return self.fraud_rows + self.legit_rows

    @property
    def rows_by_label(self) -> Mapping[int, int]:
        return {0: self.legit_rows, 1: self.fraud_rows}

    def require_fraud(self) -> "Balance":
        """Raise ``UnusableInputError`` if there are no fraud rows to train on."""
        if not self.trainable:
            raise UnusableInputError(
                f"Cannot train: no fraud among {self.labelled_rows} rows."
            )
        return self

    def __str__(self) -> str:
        return f"{self.fraud_rows} fraud and {self.legit_rows} legit ({self.fraud_pct:.2f}% fraud)"


def class_weight(
    label_col: str, fraud_weight: float, legit_weight: float = 1.0
) -> Column:
    """Return each row's training weight based on its label."""
    return F.when(F.col(label_col) == 1, fraud_weight).otherwise(legit_weight)
