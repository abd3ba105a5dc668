"""Predefined queries. Each takes a SparkSession and a folder of source tables, and returns a DataFrame.

Queries that write tables use a temporary warehouse in the session's scratch space. To persist the output, call the
``patronage.plans`` functions with your own warehouse. The ``sql`` folder holds reference SQL for the exact results.
"""
