"""Binary classification metrics computed from the columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (actual, predicted) class of each cell of the confusion matrix; class 1 is positive.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


@dataclass(frozen=True)
class Ratio:
    """A ratio of two integer SQL expressions. Evaluates to null when the denominator is 0."""

    numerator: str
    denominator: str

    def fraction(self) -> Column:
        return F.expr(
            f"try_divide(double({self.numerator}), double({self.denominator}))"
        )

    def percent(self) -> Column:
        """Return the percentage to 3 decimals, using integer math to round ties away from zero."""
        numer = to_decimal(self.numerator)
        denom = to_decimal(self.denominator)
        rounding_offset = f"if({numer} < 0, -{denom}, {denom})"
        return F.expr(
            f"((200000 * {numer} + {rounding_offset}) div nullif(2 * {denom}, 0)) / 1000"
        )


def to_decimal(count: str) -> str:
    """Cast a count to a 38-digit decimal, because products of counts can overflow 64 bits."""
    return f"CAST({count} AS DECIMAL(38, 0))"


def confusion_counts() -> list[Column]:
    """Return aggregates that count each confusion matrix cell from ``actual`` and ``prediction``."""
    return [
        F.expr(f"count_if(actual = {actual} AND prediction = {predicted})").alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def accuracy() -> Ratio:
    return Ratio("tp + tn", "tn + fp + fn + tp")


def kappa() -> Ratio:
    """Return Cohen's kappa: accuracy corrected for chance agreement given the class frequencies."""
    return Ratio(
        f"2 * ({to_decimal('tp')} * tn - {to_decimal('fp')} * fn)",
        f"{to_decimal('tp + fp')} * (fp + tn) + {to_decimal('tp + fn')} * (fn + tn)",
    )


def recall() -> Ratio:
    return Ratio("tp", "tp + fn")


def f1() -> Ratio:
    return Ratio("2 * tp", "2 * tp + fp + fn")


def roc_auc() -> Ratio:
    """Return the area under the ROC curve.

    Also requires ``half_wins``: 2 per pair where a positive outranks a negative, plus 1 per tie.
    """
    return Ratio("half_wins", f"2 * {to_decimal('tp + fn')} * (tn + fp)")
