"""Named jobs: each reads the tables of a folder and returns its result as a DataFrame.

Every job takes ``(spark, folder)`` and reads whole tables; jobs with sinks write under
the session's shared checkpoint folder and return what the sink holds afterwards.
"""
