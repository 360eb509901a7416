"""Predictive models for prioritising follow-up calls and inspections."""
