"""Column expression helpers. None of these trigger a Spark job."""
