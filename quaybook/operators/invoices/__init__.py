"""Reconcile invoices with packing lists.

Each invoice code has a billed package count, weight and volume. `pools` finds its candidate packing
lines, `search` looks for a subset of their packages that matches the billed totals, and `results` turns
the search output into verdicts and reports.
"""
