"""Label formatting for dashboard tiles. A null value produces a null label."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit

# Amounts are shown in rupiah.
CURRENCY_PREFIX = "Rp "


def count_label(value: Column) -> Column:
    """Truncate a number toward zero and format it with thousands separators: ``1,103``."""
    return format_number(value - value % 1, 0)


def money_label(value: Column, prefix: str = CURRENCY_PREFIX) -> Column:
    """Truncate an amount toward zero and format it with a currency prefix: ``Rp 1,103``."""
    return concat(lit(prefix), count_label(value))


def hour_label(hour: Column) -> Column:
    """Format an hour of day as a time: ``8:00``."""
    return concat(hour.cast("string"), lit(":00"))
