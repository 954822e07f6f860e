"""Model training, tuning, persistence and scoring with Spark MLlib."""
