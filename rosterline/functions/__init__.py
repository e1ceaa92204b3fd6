"""Column-level building blocks: country constants, clocks and ids, rules, broadcast sizing."""
