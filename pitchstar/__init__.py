"""pitchstar: a football match warehouse built on Spark DataFrames.

It turns raw daily CSV match listings and saved results pages into a star
schema (competitions, teams, times and a match fact), applies increments that
are safe to replay, reports data-quality problems as DataFrames and answers
analytical questions over the stored star.
"""

__version__ = "0.1.0"
