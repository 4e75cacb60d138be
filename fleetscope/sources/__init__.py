"""Typed reads of landed inventory tables, advisory feeds, API pages and exports."""
