"""Models fitted to historical data, for checks that can't be expressed as fixed thresholds."""
