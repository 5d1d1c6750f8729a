"""Natural-hazard analytics on Spark, from raw feed responses to per-event population exposure."""

__version__ = "0.1.0"
