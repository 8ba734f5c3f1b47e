"""lorehouse: a Spark-native warehouse for catalogue data landed from JSON APIs.

Raw API records are landed into string-typed raw tables, typed and guarded in
staging models, linked through edge tables, and published as dimensions,
facts, bridges, wide tables and report queries.  Every step is a DataFrame
transformation that Catalyst plans; nothing runs row by row in Python.
"""

__all__ = ["session", "functions", "operators", "sources", "plans"]
