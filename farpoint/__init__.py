"""farpoint: clustering and distance-based anomaly detection on Spark.

The library loads tabular measurements (Parquet tables or uploaded CSV files),
encodes categorical columns with frequency-ranked dictionaries, fits k-means or
bisecting k-means with the number of clusters chosen by silhouette, and reports
rows that lie far from every cluster centre.  Everything runs as Spark
DataFrame / MLlib / Structured Streaming jobs; only small models (centres,
dictionaries of bounded size, per-cluster statistics) reach the driver.
"""

__version__ = "0.1.0"
