"""Row-level transformations and checks, written as Spark SQL expressions."""
