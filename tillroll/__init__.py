"""Retail analytics on Apache Spark: from raw point-of-sale exports to marts, dashboards and forecasts."""
