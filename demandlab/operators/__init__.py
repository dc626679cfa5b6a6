"""DataFrame-to-DataFrame building blocks of the feature, model and price jobs."""
