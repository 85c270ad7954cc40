"""Shop and marketing analytics on Spark.

The package turns the raw exports of an online shop (customers, products,
orders, order lines, web sessions, daily ad spend and e-mail events) into
typed staging views, per-order financials, finance / attribution / lifetime
value marts, and the analyses built on them: cohort retention, ad spend
against revenue, RFM segmentation, data-quality reports and more.

Every operator is a function from DataFrames to a DataFrame written with
Spark's built-in expressions, so Catalyst plans it and it runs unchanged on a
cluster.  ``boutique.jobs`` wraps each operator as a job over a folder of raw
Parquet tables.
"""

__all__ = ["jobs"]
