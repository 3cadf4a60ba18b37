"""lotwise: order billing and regional stock allocation on Apache Spark.

See ``lotwise.plans.billing.BillingRun`` for the end-to-end job and
``lotwise.plans.queries`` for one function per named result.
"""
