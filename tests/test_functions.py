import datetime as dt
from decimal import Decimal

import pytest
from bidscope.functions.units import wei_to_eth


@pytest.mark.parametrize(
    "wei,eth",
    [
        (0, "0"),
        (1, "0.000000000000000001"),
        (10**18 - 1, "0.999999999999999999"),
        (10**18, "1"),
        (12345678901234567891, "12.345678901234567891"),
        (10**37 - 1, "9999999999999999999.999999999999999999"),
        (-5, "-0.000000000000000005"),
        (-(15 * 10**17), "-1.5"),
    ],
)
def test_wei_to_eth_is_exact(spark, wei, eth):
    df = spark.createDataFrame([(Decimal(wei),)], "v decimal(38,0)")
    got = df.select(wei_to_eth("v").alias("e")).first()["e"]
    assert got == Decimal(eth)
    assert df.select(wei_to_eth("v").alias("e")).schema["e"].dataType.simpleString() == "decimal(38,18)"


def test_wei_to_eth_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "v decimal(38,0)")
    assert df.select(wei_to_eth("v").alias("e")).first()["e"] is None
