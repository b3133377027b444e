"""DataFrame-to-DataFrame operators over ticks, forecasts and feeds."""
