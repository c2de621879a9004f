"""casebook: monthly reporting on underwriting cases with Spark.

Applications move through review stages until a decision. The package turns the
raw extracts (application header versions, review tasks, applicants and the
stage log) into a cases table and a family of monthly reports, all as Spark
DataFrame plans that partition and shuffle on their keys.
"""

__all__ = ["runtime", "sources", "functions", "operators", "plans", "streaming"]
