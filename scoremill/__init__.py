"""Credit scoring on Spark: clean raw monthly records, tune a model and score requests."""

__version__ = "0.1.0"
