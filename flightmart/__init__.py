"""Flight delay analytics on Spark: landing, cleaning, star schemas, reports and streams."""
