"""Plans: the model's layers composed from the operators, batch jobs and named reports."""
