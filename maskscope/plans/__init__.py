"""Jobs: each takes a Spark session and a table root and returns a DataFrame."""
