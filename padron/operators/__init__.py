"""Generic DataFrame operators, configured by column names."""
