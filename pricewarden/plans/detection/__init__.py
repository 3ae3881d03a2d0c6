"""Price anomaly detection using rules and outlier models, and maintenance of the findings table."""
