"""Jobs: each takes a SparkSession and the folder holding the stored tables and
returns the DataFrame of one report, composed from the operators."""
