"""Pipeline jobs. Each reads stored input, applies operators, writes layers and reports results."""
