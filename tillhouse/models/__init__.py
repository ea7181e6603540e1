"""Models built on the silver and gold layers, all trained in Spark without sampling."""
