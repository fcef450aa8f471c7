"""The traffic report and its summaries, built from the star schema."""
