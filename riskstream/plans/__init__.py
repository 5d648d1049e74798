"""The jobs. Each public job takes ``(spark, folder)`` with ``folder`` holding the landed
topic tables and returns a DataFrame; helpers named ``*_rows`` take DataFrames."""
