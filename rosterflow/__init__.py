"""Membership analytics on Spark: logins, subscriptions, loyalty points and email engagement."""

__version__ = "0.1.0"
