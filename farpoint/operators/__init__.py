"""DataFrame operators: versions, dictionaries, clustering, silhouette, anomalies."""
