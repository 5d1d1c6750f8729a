"""The bronze, silver and gold layers, and the pipelines that build, validate and publish them."""
