"""Readers for the landed tables, scraped JSON files, inbox messages and pages."""
