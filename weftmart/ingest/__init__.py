"""Split incoming reports into sections and clean their rows."""
