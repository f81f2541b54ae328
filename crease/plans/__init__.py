"""Plans: tables and reports composed from operators, with the jobs that write them."""
