"""Models trained on warehouse data: congestion, travel time, volume, risk and regimes."""
