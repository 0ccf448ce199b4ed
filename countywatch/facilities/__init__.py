"""Facility master data: history, addresses, duplicate detection and operating companies."""
