"""DataFrame operators: relational building blocks, data-quality checks and graph walks."""
