"""askmart: a star-schema data mart for Q&A forums, built on PySpark."""

__version__ = "0.1.0"
