"""Spark SQL expression builders and small numeric helpers. Nothing here triggers a Spark job."""
