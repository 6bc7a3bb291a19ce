"""Input tables and the readers that parse raw service responses into typed rows."""
