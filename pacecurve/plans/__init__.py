"""Ready-made jobs over the stored tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame (jobs that publish a table write it
first and return the table read back).
"""
