"""Issuing merchant statements: a stored table that only ever grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwright.operators.closes import merchant_statements
from cartwright.sources.warehouse import Warehouse

TABLE = "merchant_statements"


def issue_statements(warehouse: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Add the statements of all closes since the last run and return the whole table.

    Issued statements stay as they are, in files that are never written again.
    A run that stops before its commit issues nothing, so a rerun gives the
    same statements.
    """
    refund_feeds = (feeds["refunds_storefront"], feeds["refunds_payments"], feeds["refunds_pos"])
    due = merchant_statements(feeds["shop_orders"], feeds["order_lines"], refund_feeds, warehouse.read(TABLE))
    new = warehouse.write(TABLE, due)
    warehouse.commit({TABLE: {0: [*warehouse.parts(TABLE).get(0, []), *new[0]]}})
    warehouse.publish(names=[TABLE])
    return warehouse.read(TABLE)
