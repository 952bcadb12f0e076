"""placecraft: a Spark-native batch engine for a catalogue of places.

It cleans and numbers raw listings, profiles the catalogue, clusters districts,
generates reproducible preference-biased ratings, serves recommendations and
keeps the catalogue and rating tables current from change feeds and streams.
Every operator is a function from DataFrames (or Columns) to DataFrames (or
Columns) that stays distributed from source to sink.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
