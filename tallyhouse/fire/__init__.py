"""Fire department calls. Each row represents one unit dispatched to one call."""
