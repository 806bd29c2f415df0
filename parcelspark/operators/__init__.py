"""DataFrame → DataFrame operators over listings, estimates and change events."""
