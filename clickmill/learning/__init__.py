"""Model fitting, validation and hyperparameter search on top of Spark MLlib."""
