"""Structured Streaming jobs that keep raw tables, facts and reports current."""
