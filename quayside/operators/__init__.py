"""Generic DataFrame operators, independent of the port and trade domain."""
