"""Reporting jobs that publish the window vs. patient comparison."""
