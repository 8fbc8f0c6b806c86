"""featurelab: cleaning, class reports, PCA and classifier evaluation for labelled
tables of numeric URL features, built on Spark DataFrames."""

__version__ = "0.1.0"
