"""Rating prediction models. A fitted model consists of a few DataFrames and its settings."""
