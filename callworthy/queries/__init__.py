"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables use a temporary warehouse. To retain those tables, call the underlying job in
``callworthy.plans`` or ``callworthy.streaming`` with your own warehouse.
"""
