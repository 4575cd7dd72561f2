"""Reports on the star schema and staged events: audience, charts, sessions and listening habits."""
