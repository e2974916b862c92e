"""vitalstat: health-survey analytics on Spark.

Analyses over respondent-level survey tables (demographic, medications, questionnaire, diet),
a drug side-effect catalogue, age bands and a feed of arriving demographic files. Every
analysis is a DataFrame-to-DataFrame function; the job functions in ``vitalstat.plans`` and
``vitalstat.streaming`` load the tables from a folder and run one analysis end to end.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
