"""Record formats and the parsers that convert them to flat or typed rows."""
