"""Restartable batch jobs that combine operators and write their results to a store."""
