"""Subscriptions: the subscriber summary, cleaned terms, retention and products."""
