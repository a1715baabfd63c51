"""Small hand-worked tables for the golden cases. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from ledgermig.schemas import TABLES
from ledgermig.sources.tables import Tables

BALANCE_PATH = "incremental/0001/1/1-TC_ACCOUNT_BALANCE.unl"
ACCUMULATOR_PATH = "incremental/0001/1/1-CBE_SUBSCRIBER_CUM.unl"

BALANCE_FEED = """ID|APPLY|EXPIRE|ACCOUNT|AMOUNT0|AMOUNT1|TYPE|HOME|FLAGS
1|2020-01-01T00:00:00Z|2037-01-01T00:00:00Z|10|1234450|0|2000|1|000000000000000
2|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|10|0|50000|2200|1|010000000000000
3|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|10|20000|0|2500|1|000000000000000
4|2021-03-14T02:30:00Z|2037-01-01T00:00:00Z|20|-5000|0|2500|1|000000000000000
5|2020-01-01T00:00:00Z||20|15|0|5002|1|000000000000000
6|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|20|7|9|5001|1|001000000000000
7|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|10|1|0|5003|1|000000000000000
8|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|10|1|0|9999|1|000000000000000
9|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|30|1|0|2000|1|000000000000000
10|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|40|1|0|2000|1|000000000000000
11|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|10|oops|0|2000|1|000000000000000"""

ACCUMULATOR_FEED = """SUBSCRIBER|CODE|APPLY|EXPIRE|AMOUNT|PREAMOUNT|FLAGS|HOME
501|100|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|12.345|0|010000000000000|1
501|100|2020-02-01T00:00:00Z|2037-01-01T00:00:00Z|-3|0|000000000000000|1
502|101|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|0|0|000000000000000|1
502|102|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|4|0|000000000000000|1
501|103|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|8|0|000000000000000|1
503|100|2020-01-01T00:00:00Z|2020-02-01T00:00:00Z|1|0|000000000000000|1"""


def D(x):
    return None if x is None else Decimal(str(x))


def feed_rows(path: str, text: str):
    return [(path, i + 1, line) for i, line in enumerate(text.split("\n"))]


def golden_tables(spark, feed_lines=None, headers=None, buckets=None) -> Tables:
    rows = {
        "feed_lines": feed_lines if feed_lines is not None else (
            feed_rows(BALANCE_PATH, BALANCE_FEED) + feed_rows(ACCUMULATOR_PATH, ACCUMULATOR_FEED)),
        "access_keys": [("10", "account", 100), ("020", "account", 200), ("30", "account", 300),
                        ("not-a-number", "account", 100), ("501", "service", 100), ("502", "service", 200)],
        "balance_groups": [(100, 1, 1), (200, 2, 1)],
        "code_map": [("balance", 2000, 764, 2, None), ("balance", 2200, 764, 2, None),
                     ("balance", 2500, 765, 2, None), ("balance", 5001, 1000010, 0, None),
                     ("balance", 5002, 1000020, -1, None), ("balance", 5003, 1000099, 0, None),
                     ("accumulator", 100, 20000001, None, "Master"), ("accumulator", 100, 20000009, None, "Child"),
                     ("accumulator", 101, 20000002, None, None), ("accumulator", 102, 20000003, None, "Child"),
                     ("accumulator", 103, 1000010, None, "Master")],
        "resource_catalog": [(764, "R764"), (765, "R765"), (840, "R840"), (1000010, "R1000010"),
                             (1000020, "R1000020")],
        "deals": [(1, "GOLD"), (2, "SILVER"), (3, "BRONZE")],
        "packages": [(1, "GOLD"), (2, "SILVER"), (3, "BRONZE")],
        "purchases": [(1, 1, 1), (1, 2, 1), (2, 2, 3), (2, 3, 1)],
        "credit_limits": [(1, 764, None, D(100), 0, "50"), (1, 1000010, None, D(100), 0, "50"),
                          (2, 1000010, D(-5), D(10), 0, None), (2, 20000001, D(-5), D(10), 0, None),
                          (3, 1000010, D(-7), D(70), 0, "9")],
        "credit_profiles": [(201, 10, None, D(100), 0, "|50"), (201, 11, D(-5), None, 0, "|")],
        "balance_headers": headers or [],
        "balance_buckets": buckets or [],
    }
    overrides = {name: spark.createDataFrame(data, TABLES[name]) for name, data in rows.items()}
    return Tables(spark, "unused", overrides)
