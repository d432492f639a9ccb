"""Generic DataFrame operators, parameterized by column name, with no lending-specific logic."""
