"""feira: a Spark-native sales warehouse and reporting library for an online marketplace.

Raw feeds of orders, order lines, customers, sellers, products, locations, payments,
reviews and a category translation are staged, cleaned into four dimensions and one
order-line fact, validated, published as versioned Parquet, and reported on.
Everything is expressed with DataFrame operations so Catalyst plans the work.
"""

__version__ = "0.1.0"
