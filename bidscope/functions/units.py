"""Exact conversion between wei and ETH (10^18 wei = 1 ETH).

Dividing a ``decimal(38,0)`` by 10^18 in Spark yields ``decimal(38,6)`` and
silently drops twelve digits, and a double cannot hold a 20-digit wei value.
The conversion below splits the value into whole ETH and a wei remainder,
scales only the remainder, and adds them back with types chosen so that the
sum is exactly ``decimal(38,18)``. It is exact for every value below 10^37
wei, which covers every value ingest accepts (1 to 37 digits).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.schemas import ETH

WEI_PER_ETH = 10**18


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wei_to_eth(c: Column | str) -> Column:
    """Exact ``decimal(38,18)`` ETH amount of a wei column (NULL stays NULL)."""
    wei = _as_col(c).cast("decimal(38,0)")
    unit = F.lit(Decimal(WEI_PER_ETH)).cast("decimal(19,0)")
    remainder = wei % unit
    whole = ((wei - remainder) / unit).cast("decimal(19,0)")
    fraction = remainder.cast("decimal(18,0)") * F.lit(Decimal("1E-18")).cast(
        "decimal(18,18)"
    )
    return (whole + fraction).cast(ETH)


def wei_to_double(c: Column | str) -> Column:
    """ETH amount as a double, for charting and averages."""
    return wei_to_eth(c).cast("double")


def zero_wei() -> Column:
    return F.lit(Decimal(0)).cast("decimal(38,0)")
