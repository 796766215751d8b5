"""Plans: staging, the wide ride table, the star schema, history questions, reports and checks."""
