"""Reading the exports and writing reports and staged tables."""
