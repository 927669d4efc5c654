"""Reusable DataFrame operators the report jobs are composed from."""
