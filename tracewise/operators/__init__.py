"""Schema-independent operators over event logs, composed from DataFrame calls."""
