"""User-facing read operators built on the plans and sources."""
