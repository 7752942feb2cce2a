"""Usage and revenue analytics for a mobile operator's warehouse, on Spark.

Raw usage feeds (calls, text messages, data sessions) are rolled up to one
row per subscriber and month, priced against each subscriber's tariff,
checked, published as a month-partitioned star schema and reported as
revenue per plan. Everything is a DataFrame function; ``ledgerline.jobs``
composes them into runnable jobs.
"""
