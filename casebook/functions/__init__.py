"""Column expressions and small reusable plan pieces shared by the reports."""
