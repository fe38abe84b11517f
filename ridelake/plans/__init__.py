"""Environment-wide jobs: deployment, promotion, the monthly cycle and publishing to the SQL catalog."""
