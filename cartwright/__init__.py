"""cartwright: a Spark-native commerce analytics pipeline.

Raw order, line, shipment, merchant, product and refund feeds become typed
staging views, current-state dimensions, order and order-line facts and
revenue reports; facts refresh incrementally, and checks reconcile revenue.
Every operator is a plain DataFrame function that Spark plans and runs.
"""

__version__ = "0.1.0"
