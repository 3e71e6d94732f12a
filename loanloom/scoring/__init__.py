"""Default risk scoring: a rule-based score, a logistic regression, and evaluation tools."""
