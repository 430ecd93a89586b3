"""Layer jobs (dimension, bronze, silver, gold, full refresh) and named queries."""
