"""examlens: exam-result analytics on Spark DataFrames.

The library loads yearly delimited result extracts into a fact table, applies
campus recodes, and answers the analytical views of an exam-results dashboard
(score trends with confidence intervals, program comparisons with fuzzy name
matching, league tables) as lazy DataFrame plans. Every function takes and
returns DataFrames; nothing is collected to the driver except small
configuration tables (recode rules) that define the plan itself.
"""

from examlens.schema import FACT_COLUMNS, SCORE_COLUMNS, fact_schema

__all__ = ["FACT_COLUMNS", "SCORE_COLUMNS", "fact_schema"]
