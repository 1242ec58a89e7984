"""Skew-resistant joins, rankings and graph algorithms.

This package contains no payroll-specific logic.
"""
