"""Feature encoding and MLlib default models."""
