"""Find organisations, plan outreach campaigns and report on their delivery, with Apache Spark.

The library operates only on tables and files; it never fetches web pages or sends email.
"""

__version__ = "0.1.0"
