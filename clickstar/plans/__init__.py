"""Report plans over the star, and the job entry points that run them on stored tables."""
