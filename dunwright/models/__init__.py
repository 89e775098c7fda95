"""Models for targeting the next campaign."""
