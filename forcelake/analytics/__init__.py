"""Reports on exercises, force curves and users."""
