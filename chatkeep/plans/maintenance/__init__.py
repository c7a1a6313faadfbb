"""Table upkeep: rules, the nightly run and reference validation."""
