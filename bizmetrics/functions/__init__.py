"""Column-level building blocks: calendar periods, exact rounding, date labels."""
