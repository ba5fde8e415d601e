"""Operators run on any event-shaped table once its columns are bound to the event schema."""

import pytest

from clickpulse.operators import cleaning, retention
from tests.conftest import data_dir

# Orders as events: customer = user, order date = time, status = event type.
EXPECTED_ROWS = {"sf0.001": 786, "sf0.01": 1845}


@pytest.mark.parametrize("size", sorted(EXPECTED_ROWS))
def test_cohort_retention_on_orders(spark, size):
    orders = spark.read.parquet(f"{data_dir()}/{size}/orders.parquet")
    ev = cleaning.bind_events(
        orders, event_id="o_orderkey", user="o_custkey", ts="o_orderdate", event_type="o_orderstatus"
    )
    cells = retention.cohort_retention(ev)
    assert cells.count() == EXPECTED_ROWS[size]
    sizes = {r[0]: r[2] for r in cells.where("months_since_signup = 0").collect()}
    first = orders.groupBy("o_custkey").agg({"o_orderdate": "min"}).count()
    assert sum(sizes.values()) == first
