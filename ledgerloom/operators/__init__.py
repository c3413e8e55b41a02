"""Reusable set-based building blocks shared by the business jobs."""
