"""Clinic analytics: revenue, staffing, patient journeys and approximate aggregates."""
