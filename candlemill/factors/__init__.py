"""Technical factors, factor formulas and the factor catalog."""
