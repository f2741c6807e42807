"""torquebook: vehicle-sales analytics on Spark.

Loads and validates sales exports into a star schema and answers market
questions (regional and brand share, growth, rolling revenue, price bands,
incentives, satisfaction, dealer margins, potential scores) with pure
DataFrame operators built from Spark's built-in expressions.
"""
