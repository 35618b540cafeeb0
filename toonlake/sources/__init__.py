"""sources of toonlake."""
