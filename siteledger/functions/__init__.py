"""Column expressions: text clean-up, links and date rules. All are built from
Spark's own functions, so they stay inside whole-stage code generation."""
