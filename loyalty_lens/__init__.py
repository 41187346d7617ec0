"""Loyalty-programme analytics on Spark.

Reads the member extract, the monthly flight activity and the calendar,
cleans and joins them, and computes lifetime-value, points, flight and
membership analyses as Spark DataFrame plans. Nothing is collected to the
driver: every result is a lazy DataFrame that Spark partitions and shuffles.
"""

from loyalty_lens.model import LoyaltyData, load_raw, load_data

__all__ = ["LoyaltyData", "load_raw", "load_data"]
