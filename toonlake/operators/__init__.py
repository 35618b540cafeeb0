"""operators of toonlake."""
