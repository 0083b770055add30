"""Lake loading, warehouse publishing and climate analytics for daily weather-station readings."""

__version__ = "0.1.0"
