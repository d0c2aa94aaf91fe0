"""The study's tables and jobs, built from the generic operators."""
