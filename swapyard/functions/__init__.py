"""Column expressions shared by the operators: JSON payload access, topic
rules, UTC calendar helpers, rounding and display formatting."""
