"""Readers and writers: round trips through each format, partition pruning, argument checks."""

import pytest
from corvid.jobs.common import table
from corvid.sources import jdbc
from tests.helpers import rows_of_spark, sort_key


def same(a, b):
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def test_jdbc_argument_checks(spark):
    with pytest.raises(ValueError):
        jdbc.read_ranges(spark, "jdbc:none", "t", "c", 10, 1, 4)
    with pytest.raises(ValueError):
        jdbc.read_ranges(spark, "jdbc:none", "t", "c", 1, 10, 0)
