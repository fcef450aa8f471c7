"""Location, traffic condition and time series analytics on the star schema."""
