"""The analyses: each builds one lazy DataFrame from the stored tables."""
