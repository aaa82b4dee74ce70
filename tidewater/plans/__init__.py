"""Domain jobs. Functions named like a report take ``(spark, root)`` where ``root``
is the folder holding the source tables, and return a DataFrame."""
