"""streaming of toonlake."""
