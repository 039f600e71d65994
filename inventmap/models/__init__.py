"""Statistical models of the panel and the publication feed, fitted with Spark aggregates and MLlib."""
