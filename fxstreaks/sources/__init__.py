"""Readers: stored tables, landed CSV lines, rate-service responses, JDBC."""
