"""Reusable distributed operators that are independent of the store's schema."""
