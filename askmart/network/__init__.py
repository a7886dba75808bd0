"""Graph analytics on tags that co-occur on the same question."""
