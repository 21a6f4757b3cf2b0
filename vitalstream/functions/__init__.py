"""Small column expressions shared by operators and jobs."""
