"""Detect anomalous client behaviour in application logs and keep benign noise out of the security event store."""

__version__ = "0.1.0"
