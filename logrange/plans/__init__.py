"""Jobs over one folder of log tables; each takes (spark, folder) and returns a DataFrame."""
