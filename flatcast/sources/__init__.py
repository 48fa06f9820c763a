"""Tables, topics and dictionaries: where rows come from and where they go."""
