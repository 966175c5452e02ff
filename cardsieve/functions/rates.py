"""Classification metrics computed from the confusion matrix columns tp, fp, tn and fn.

Fraud is the positive class. A metric is 0 when its denominator is 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.numbers import safe_divide

CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")
STANDARD_RATES = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "false_positive_rate",
    "false_negative_rate",
)
ALERT_RATES = ("precision", "recall", "false_positive_rate")
PERCENTAGES = ("catch_rate_pct", "false_alarm_pct")


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score with a single division so that rounding errors cannot break ties."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def rate(name: str) -> Column:
    """Return the named metric. Only the count columns it references need to exist."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COUNTS)
    formulas = {
        "accuracy": lambda: safe_divide(tp + tn, tp + fp + tn + fn),
        "precision": lambda: safe_divide(tp, tp + fp),
        "recall": lambda: safe_divide(tp, tp + fn),
        "f1_score": lambda: f1(tp, fp, fn),
        "false_positive_rate": lambda: safe_divide(fp, fp + tn),
        "false_negative_rate": lambda: safe_divide(fn, fn + tp),
        "catch_rate_pct": lambda: 100 * rate("recall"),
        "false_alarm_pct": lambda: 100 * rate("false_positive_rate"),
        "weighted_f1": lambda: safe_divide(
            (tp + fn) * f1(tp, fp, fn) + (tn + fp) * f1(tn, fn, fp), tp + fp + tn + fn
        ),
    }
    return formulas[name]()


def rate_columns(*names: str) -> dict[str, Column]:
    """Return the named metrics as a mapping for ``withColumns``."""
    return {name: rate(name) for name in names}
