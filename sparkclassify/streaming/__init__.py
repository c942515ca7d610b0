"""The comment queue as a stream: scoring, first-delivery dedupe and hourly counts."""
