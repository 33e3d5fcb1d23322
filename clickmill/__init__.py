"""Click-log feature engineering and conversion modelling on Apache Spark."""
