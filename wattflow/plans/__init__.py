"""Jobs that chain operators, write their outputs, and the registered queries."""
