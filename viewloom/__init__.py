"""Analytics for a video-on-demand service on Spark: from daily feeds to a star schema and KPIs."""

__version__ = "0.1.0"
