"""Readers for stored tables and landed raw payloads."""
