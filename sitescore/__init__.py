"""Location safety analytics on Spark.

Scores bicycle racks by the crimes recorded near them and recommends the
safest racks near any point, for San Francisco and Chicago exports. Every
job is a DataFrame plan: ingest and clean the raw exports, count incidents
in a box around each rack with a grid equi-join, rank the counts into a
score, answer whole tables of location requests, and report crime
frequencies.
"""

from sitescore.profiles import CHI, SF, CityProfile

__all__ = ["CHI", "SF", "CityProfile"]
