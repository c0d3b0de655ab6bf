"""Models trained on sales curves and patient histories."""
