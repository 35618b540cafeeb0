"""plans of toonlake."""
