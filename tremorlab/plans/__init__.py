"""The analyses: operators bound to the readings' columns and validation rules."""
