"""functions of toonlake."""
