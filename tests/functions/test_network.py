from pyspark.sql.functions import array

from opsloom.functions import network
from tests.support import evaluate_expression


def test_ipv4_to_long_is_unsigned_and_rejects_invalid_addresses(spark):
    invalid_addresses = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.0004",
        "1.2.3.4\n",
        "::1",
        "１.2.3.4",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark,
        "string",
        ["255.255.255.255", "010.0.001.9", *invalid_addresses],
        network.ipv4_to_long("x"),
    )
    assert actual == [2**32 - 1, 10 * 2**24 + 256 + 9, *[None] * len(invalid_addresses)]


def test_cidr_start_does_not_mask_host_bits(spark):
    cidrs = [
        "0.0.0.0/0",
        "0.0.0.32/26",
        "0.0.0.1/32",
        "0.0.0.0/08",
        "0.0.0.0/33",
        "0.0.0.0/",
        "0.0.0.0/008",
    ]
    actual = evaluate_expression(
        spark, "string", cidrs, array(network.cidr_start("x"), network.cidr_size("x"))
    )
    assert actual == [
        [0, 2**32],
        [32, 64],
        [1, 1],
        [0, 2**24],
        [None, None],
        [None, None],
        [None, None],
    ]


def test_long_to_ipv4_returns_dotted_decimal(spark):
    assert evaluate_expression(
        spark, "bigint", [0, 2**32 - 2], network.long_to_ipv4("x")
    ) == ["0.0.0.0", "255.255.255.254"]
