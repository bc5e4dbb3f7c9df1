"""Aggregate tables for dashboards: per episode and period, per user, and per filter setting."""
