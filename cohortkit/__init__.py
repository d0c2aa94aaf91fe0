"""Longitudinal cohort analytics on Spark: from ragged sheet exports of subjects with dated
events to clean long and nested tables, per-subject features, baseline and follow-up
summaries, Kaplan-Meier survival estimates and shareable exports."""

__version__ = "0.1.0"
