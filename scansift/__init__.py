"""Scanner-behaviour analytics on Spark: port-set mining, clustering and threat-label reports."""

__version__ = "0.1.0"
