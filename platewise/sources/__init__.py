"""Readers for the landing area, the sales message log and order payloads."""
