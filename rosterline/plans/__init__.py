"""End-to-end jobs: functions of (spark, root) returning a DataFrame, with SQL statements of their results."""
