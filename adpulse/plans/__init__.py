"""Jobs: each function takes a session and the folder holding the input tables, composes
sources, operators and sinks, and returns the result as a DataFrame. Reference SQL
constants beside a job state the same result for an independent engine."""
