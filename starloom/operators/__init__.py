"""Schema-agnostic operators composed from built-in DataFrame operations."""
