"""Pricing, settlement and merchant analytics for a voucher business, on Apache Spark."""

__version__ = "0.1.0"
