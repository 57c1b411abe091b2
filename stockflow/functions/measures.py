"""Business measures shared across reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    conv,
    datediff,
    lit,
    md5,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

from stockflow.schema import AMOUNT_TYPE

OUT_OF_STOCK = "RUPTURE"
LOW_STOCK = "FAIBLE"
IN_STOCK = "OK"

GRACE_DAYS = 7


@dataclass(frozen=True)
class Thresholds:
    """Inclusive upper bounds for the out-of-stock and low-stock statuses."""

    out_of_stock: int = 0
    low: int = 10

    def status(self, stock: Column) -> Column:
        return (
            when(stock <= self.out_of_stock, OUT_OF_STOCK)
            .when(stock <= self.low, LOW_STOCK)
            .otherwise(IN_STOCK)
        )


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return zero_if_null(F.sum(value))


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Return quantity times price as an exact, signed amount."""
    return (col(quantity) * col(price)).cast(AMOUNT_TYPE)


def strict_sum(value: Column) -> Column:
    """Sum ``value``, returning null if any input is null."""
    return when(bool_and(value.isNotNull()), F.sum(value))


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in the session time zone's DST gap."""
    return substring_index(timestamp.cast("string"), ".", 1)


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Check whether a feed row arrived more than ``grace_days`` calendar days after its order date."""
    return datediff(to_date("received_at"), to_date("commande_date")) > grace_days


def seeded_integer(seed: int, key_cols: list[str], max_value: Column) -> Column:
    """Hash the seed and keys to an integer in ``[0, max_value]``, so the result is stable across retries."""
    digest = md5(concat_ws(":", lit(seed), *key_cols))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % (max_value + 1)
